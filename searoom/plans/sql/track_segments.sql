-- uses: track_steps
WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (step_s > 1800) OVER (PARTITION BY mmsi ORDER BY ts) AS segment
    FROM track_steps
)
SELECT mmsi, segment::INT AS segment_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_points, avg(sog) AS mean_sog,
       coalesce(sum(step_nm) FILTER (step_s <= 1800 AND step_kn <= 45), 0) AS distance_nm,
       count(*) FILTER (step_s <= 1800 AND step_kn > 45) AS n_jumps,
       max(step_s) FILTER (step_s > 1800) AS gap_before_s
FROM numbered
GROUP BY mmsi, segment
