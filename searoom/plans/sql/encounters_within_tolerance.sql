-- uses: bucketed_positions
WITH pairs AS (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.ts AS time_1, b.ts AS time_2,
           date_diff('second', a.ts, b.ts)::INT AS gap_s, a.time_bucket = b.time_bucket AS same_minute,
           6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m
    FROM (SELECT *, time_bucket + unnest([-1, 0, 1]) AS near_bucket FROM bucketed_positions) a
    JOIN bucketed_positions b ON a.near_bucket = b.time_bucket AND a.mmsi < b.mmsi
    WHERE a.sog >= 5 AND b.sog >= 5
      AND if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) >= 20
)
SELECT * EXCLUDE (dist_m), min(dist_m) AS dist_m
FROM pairs
WHERE abs(gap_s) <= 60 AND dist_m <= 500
GROUP BY ALL
