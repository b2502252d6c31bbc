-- uses: encounter_candidates
WITH gaps AS (
    SELECT *, epoch(time_1 - lag(time_1) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY time_1)) AS gap_s
    FROM encounter_candidates
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 600) OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY time_1) AS episode
    FROM gaps
)
SELECT mmsi_1, mmsi_2, min(time_1) OVER whole AS start_ts, max(time_1) OVER whole AS end_ts,
       count(*) OVER whole AS n_candidates, dist_m AS min_dist_m, time_1 AS closest_ts,
       (lat_1 + lat_2) / 2 AS latitude, (lon_1 + lon_2) / 2 AS longitude, course_diff
FROM numbered
WINDOW whole AS (PARTITION BY mmsi_1, mmsi_2, episode)
QUALIFY 1 = row_number() OVER (PARTITION BY mmsi_1, mmsi_2, episode ORDER BY dist_m, time_1, time_2)
