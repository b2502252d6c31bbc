-- uses: same_minute_pairs
SELECT * EXCLUDE (cog_1, cog_2, adjacent)
FROM same_minute_pairs
WHERE sog_1 >= 5 AND sog_2 >= 5 AND course_diff >= 20 AND dist_m <= 500
QUALIFY 1 = row_number() OVER (
    PARTITION BY mmsi_1, mmsi_2, time_1, time_2
    ORDER BY dist_m, lat_1, lon_1, lat_2, lon_2, course_diff, sog_1, sog_2,
             vessel_1 NULLS FIRST, vessel_2 NULLS FIRST)
