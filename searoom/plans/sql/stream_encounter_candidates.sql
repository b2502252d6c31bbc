-- uses: area_rows
WITH eligible AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts
    FROM area_rows
    WHERE timely AND NOT excluded_status AND NOT service AND sog >= 5
)
SELECT DISTINCT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.ts AS time_1, b.ts AS time_2,
       a.latitude AS lat_1, a.longitude AS lon_1, b.latitude AS lat_2, b.longitude AS lon_2,
       6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m
FROM eligible a JOIN eligible b USING (minute_ts)
WHERE a.mmsi < b.mmsi AND dist_m <= 500
  AND if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) >= 20
