-- uses: track_steps
WITH watched AS (
    SELECT *, coalesce(epoch(next_ts - ts) > 900, true) AS fades
    FROM track_steps
    WHERE sog >= 5 AND ts + INTERVAL 900 SECONDS < (SELECT max(ts) FROM track_steps)
)
SELECT floor(latitude / 0.05::DOUBLE)::INTEGER AS grid_lat,
       floor(longitude / 0.05::DOUBLE)::INTEGER AS grid_lon,
       count(DISTINCT mmsi) AS n_vessels,
       count(*) FILTER (fades) AS n_silences,
       count(DISTINCT mmsi) FILTER (fades) / n_vessels AS silent_share
FROM watched
GROUP BY grid_lat, grid_lon
