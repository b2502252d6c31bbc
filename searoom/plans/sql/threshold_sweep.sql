-- uses: same_minute_pairs
WITH limits AS (
    SELECT *, unnest([0, 20, 45]) AS min_course_diff
    FROM (SELECT *, unnest([2, 5, 8]) AS min_sog FROM (SELECT unnest([100, 250, 500, 1000]) AS max_dist_m))
)
SELECT max_dist_m, min_sog, min_course_diff,
       count(DISTINCT (mmsi_1, mmsi_2, time_1, time_2)) FILTER (dist_m IS NOT NULL) AS n_candidates,
       count(DISTINCT (mmsi_1, mmsi_2)) FILTER (dist_m IS NOT NULL) AS n_vessel_pairs,
       min(dist_m) AS closest_m
FROM limits
LEFT JOIN (FROM same_minute_pairs WHERE dist_m <= 1000)
  ON dist_m <= max_dist_m AND least(sog_1, sog_2) >= min_sog AND course_diff >= min_course_diff
GROUP BY ALL
