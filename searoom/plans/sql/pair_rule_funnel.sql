-- uses: same_minute_pairs, encounter_candidates
WITH near AS (SELECT * FROM same_minute_pairs WHERE adjacent AND dist_m <= 500)
SELECT 1 AS step_no, 'neighbours' AS stage, count(*) AS n_pairs FROM same_minute_pairs WHERE adjacent
UNION ALL SELECT 2, 'distance', count(*) FROM near
UNION ALL SELECT 3, 'speed', count(*) FROM near WHERE sog_1 >= 5 AND sog_2 >= 5
UNION ALL SELECT 4, 'course', count(*) FROM near WHERE sog_1 >= 5 AND sog_2 >= 5 AND course_diff >= 20
UNION ALL SELECT 5, 'distinct_times', count(*) FROM encounter_candidates
