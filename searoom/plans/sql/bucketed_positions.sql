-- uses: clean_positions
SELECT *,
       floor(latitude / 0.05::DOUBLE)::INT AS grid_lat,
       floor(longitude / 0.05::DOUBLE)::INT AS grid_lon,
       epoch(ts)::BIGINT // 60 AS time_bucket
FROM clean_positions
