-- uses: stream_encounter_candidates
WITH gaps AS (
    SELECT *, epoch(time_1 - lag(time_1) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY time_1)) AS gap_s
    FROM stream_encounter_candidates
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 600) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY time_1) AS episode
    FROM gaps
)
SELECT mmsi_1, mmsi_2, min(time_1) AS start_ts, max(time_1) AS end_ts, min(dist_m) AS min_dist_m,
       first(time_1 ORDER BY dist_m, time_1) AS closest_ts
FROM numbered
GROUP BY mmsi_1, mmsi_2, episode
