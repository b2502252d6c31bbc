-- The data lines of the CSV files with their time and the validity rules' verdict.
-- uses: split_csv_lines
SELECT *,
       if(regexp_full_match(ts_text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'),
          try_strptime(ts_text, '%d/%m/%Y %H:%M:%S'), NULL) AS ts,
       CASE WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN (mmsi IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND isfinite(sog))
                 IS NOT TRUE THEN 'missing_field'
            WHEN ts < '2021-12-01' OR ts >= '2022-01-01' THEN 'outside_month'
            WHEN mmsi NOT BETWEEN 200000000 AND 799999999 THEN 'bad_mmsi'
            WHEN (type_of_mobile IN ('Class A', 'Class B')) IS NOT TRUE THEN 'not_a_vessel'
            ELSE 'accepted' END AS verdict
FROM split_csv_lines
