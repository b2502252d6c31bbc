-- uses: encounters_within_tolerance
SELECT mmsi_1, mmsi_2,
       count(*) FILTER (NOT same_minute) AS n_across,
       count(*) FILTER (same_minute) AS n_same_minute,
       min(dist_m) FILTER (NOT same_minute) AS min_across_m,
       min(dist_m) FILTER (same_minute) AS min_same_minute_m,
       CASE WHEN n_same_minute = 0 THEN 'missed'
            WHEN min_across_m < min_same_minute_m THEN 'closer'
            ELSE 'none' END AS effect
FROM encounters_within_tolerance
GROUP BY mmsi_1, mmsi_2
HAVING n_across > 0
