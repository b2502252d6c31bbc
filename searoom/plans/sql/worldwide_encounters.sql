-- uses: track_points
WITH fast AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts FROM track_points WHERE sog >= 5
), pairs AS (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, minute_ts,
           6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m
    FROM fast a JOIN fast b USING (minute_ts)
    WHERE a.mmsi < b.mmsi
      AND if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) >= 20
)
SELECT mmsi_1, mmsi_2, minute_ts, count(*) AS n_pairs, min(dist_m) AS min_dist_m
FROM pairs
WHERE dist_m <= 500
GROUP BY ALL
