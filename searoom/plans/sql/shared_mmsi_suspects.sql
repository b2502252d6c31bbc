-- uses: track_steps
SELECT mmsi, ts::DATE AS report_date, count(step_nm) AS n_steps,
       count(*) FILTER (step_nm > 1 AND step_kn > 45) AS n_jumps,
       median(step_nm) FILTER (step_nm > 1 AND step_kn > 45) AS median_jump_nm
FROM track_steps
GROUP BY ALL
HAVING n_jumps >= 10 AND n_jumps * 5 >= n_steps
