-- uses: track_steps, clean_positions, encounter_candidates
WITH legs AS (
    SELECT p.mmsi, p.ts, p.cog, p.latitude, p.longitude,
           coalesce(n.step_s, 1) AS length_s,
           coalesce(n.latitude - p.latitude, 0) AS northward,
           coalesce(n.longitude - p.longitude, 0) AS apart,
           apart + CASE WHEN apart > 180 THEN -360 WHEN apart < -180 THEN 360 ELSE 0 END AS eastward
    FROM track_steps p
    LEFT JOIN track_steps n ON n.mmsi = p.mmsi AND n.ts = p.next_ts AND n.step_s <= 600 AND n.step_kn <= 45
    WHERE p.sog >= 5 AND p.cog IS NOT NULL
      AND EXISTS (SELECT 1 FROM clean_positions c WHERE c.mmsi = p.mmsi AND c.ts = p.ts)
), positions AS (
    SELECT mmsi, cog, ts + to_seconds(step) AS moment,
           latitude + northward * (step / length_s) AS lat,
           longitude + eastward * (step / length_s) AS lon
    FROM (SELECT *, unnest(range(length_s)) AS step FROM legs)
), close_seconds AS (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, moment,
           6371000 * central_angle(a.lat, a.lon, b.lat, b.lon) AS dist_m
    FROM positions a JOIN positions b USING (moment)
    WHERE a.mmsi < b.mmsi AND least(abs(a.cog - b.cog), 360 - abs(a.cog - b.cog)) >= 20
      AND dist_m <= 500
), gaps AS (
    SELECT *, epoch(moment - lag(moment) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY moment)) AS gap_s
    FROM close_seconds
), passes AS (
    SELECT mmsi_1, mmsi_2, min(moment) AS start_ts, max(moment) AS end_ts,
           count(*) AS n_seconds, min(dist_m) AS min_dist_m
    FROM (SELECT *, count(*) FILTER (gap_s > 600)
                    OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY moment) AS pass_no FROM gaps)
    GROUP BY mmsi_1, mmsi_2, pass_no
)
SELECT *, EXISTS (
           SELECT 1 FROM encounter_candidates c
           WHERE c.mmsi_1 = p.mmsi_1 AND c.mmsi_2 = p.mmsi_2
             AND time_1 BETWEEN start_ts - INTERVAL 60 SECONDS AND end_ts + INTERVAL 60 SECONDS
       ) AS detected
FROM passes p
