-- uses: bucketed_positions
WITH present AS (
    SELECT DISTINCT grid_lat, grid_lon, date_trunc('minute', ts) AS minute_ts, mmsi
    FROM bucketed_positions
), crowds AS (
    SELECT a.grid_lat, a.grid_lon, minute_ts, count(DISTINCT b.mmsi) AS crowd
    FROM present a JOIN present b USING (minute_ts)
    WHERE abs(a.grid_lat - b.grid_lat) <= 1 AND abs(a.grid_lon - b.grid_lon) <= 1
    GROUP BY ALL
)
SELECT grid_lat, grid_lon, count(*) AS occupied_minutes,
       count(*) FILTER (crowd >= 2) AS shared_minutes, max(crowd) AS peak_vessels,
       first(minute_ts ORDER BY crowd DESC, minute_ts) AS peak_minute
FROM crowds
GROUP BY ALL
