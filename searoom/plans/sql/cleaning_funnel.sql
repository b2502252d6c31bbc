-- uses: parsed_reports, valid_rows, stepped_rows, clean_positions
WITH complete AS (
    SELECT *, ts >= '2021-12-01' AND ts < '2022-01-01' AS in_month
    FROM parsed_reports
    WHERE ts IS NOT NULL AND mmsi IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND sog IS NOT NULL
), boxed AS (
    SELECT * FROM valid_rows WHERE latitude BETWEEN 50 AND 70 AND longitude BETWEEN 5 AND 35
), ordinary AS (
    SELECT sog, avg(sog) OVER (PARTITION BY mmsi) >= 1 AS moving
    FROM stepped_rows
    WHERE plausible AND NOT excluded_status
), remaining (step_no, rule_name, rows_out) AS (
    SELECT 0, 'received', count(*) FROM parsed_reports
    UNION ALL SELECT 1, 'timestamp', count(ts) FROM parsed_reports
    UNION ALL SELECT 2, 'required_fields', count(*) FROM complete
    UNION ALL SELECT 3, 'month', count(*) FROM complete WHERE in_month
    UNION ALL SELECT 4, 'mmsi_format', count(*) FROM complete
              WHERE in_month AND mmsi BETWEEN 200000000 AND 799999999
    UNION ALL SELECT 5, 'mobile_class', count(*) FROM valid_rows
    UNION ALL SELECT 6, 'coarse_box', count(*) FROM boxed
    UNION ALL SELECT 7, 'radius_box', count(*) FROM boxed
              WHERE abs(latitude - 55.225) <= 50 / 60
                AND abs(longitude - 14.245) <= 50 / (60 * cos(radians(55.225)))
    UNION ALL SELECT 8, 'radius', count(*) FROM stepped_rows
    UNION ALL SELECT 9, 'implied_speed', count(*) FROM stepped_rows WHERE plausible
    UNION ALL SELECT 10, 'status', count(*) FROM ordinary
    UNION ALL SELECT 11, 'mean_speed', count(*) FROM ordinary WHERE moving
    UNION ALL SELECT 12, 'row_speed', count(*) FROM ordinary WHERE moving AND sog >= 0.5
    UNION ALL SELECT 13, 'keywords', count(*) FROM clean_positions
)
SELECT step_no, rule_name, lag(rows_out) OVER (ORDER BY step_no) AS rows_in,
       rows_in - rows_out AS rows_dropped, rows_out
FROM remaining
QUALIFY step_no > 0
