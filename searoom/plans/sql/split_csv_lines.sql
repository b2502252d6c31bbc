-- The data lines of the CSV files with their fields, typed by position.
WITH split AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
                          lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS texts,
           list_transform(texts, lambda field: TRY_CAST(field AS DOUBLE)) AS numbers
    FROM ais_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT file_name, line_no, len(texts) AS n_fields,
       texts[1] AS ts_text, texts[2] AS type_of_mobile,
       if(regexp_full_match(texts[3], '[+-]?\d+'), TRY_CAST(texts[3] AS BIGINT), NULL) AS mmsi,
       numbers[4] AS latitude, numbers[5] AS longitude, texts[6] AS navigational_status,
       numbers[7] AS rot, numbers[8] AS sog, numbers[9] AS cog, numbers[10] AS heading,
       texts[11] AS imo, texts[12] AS callsign, texts[13] AS vessel_name, texts[14] AS ship_type
FROM split
