-- uses: same_minute_pairs
WITH together AS (
    SELECT mmsi_1, mmsi_2, date_trunc('minute', time_1) AS minute_ts, min(dist_m) AS dist_m,
           epoch(minute_ts - lag(minute_ts) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY minute_ts)) AS gap_s
    FROM same_minute_pairs
    WHERE least(sog_1, sog_2) >= 5 AND least(cog_1, cog_2) >= 0 AND greatest(cog_1, cog_2) < 360
      AND dist_m <= 500 AND course_diff < 20
    GROUP BY mmsi_1, mmsi_2, minute_ts
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 180) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY minute_ts) AS spell
    FROM together
)
SELECT mmsi_1, mmsi_2, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute,
       count(*) AS n_minutes, min(dist_m) AS min_dist_m
FROM numbered
GROUP BY mmsi_1, mmsi_2, spell
HAVING n_minutes >= 10
