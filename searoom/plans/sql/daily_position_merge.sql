-- uses: valid_rows
SELECT mmsi, ts, latitude, longitude, sog, cog, file_date,
       min(file_date) OVER (PARTITION BY mmsi, ts) AS first_file_date,
       count(*) OVER (PARTITION BY mmsi, ts) AS n_received
FROM valid_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY mmsi, ts ORDER BY file_date DESC, latitude, longitude, sog, cog NULLS FIRST)
