-- Each summary's event and vessels; what cannot be read is null.
-- uses: summary_file_fields
WITH typed AS (
    SELECT case_id, field_name,
           if(regexp_full_match(field_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
              try_strptime(field_value, '%Y-%m-%d %H:%M:%S'), NULL) AS as_time,
           if(regexp_full_match(field_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              TRY_CAST(field_value AS DOUBLE), NULL) AS as_number,
           if(regexp_full_match(field_value, '\d{1,18}'), TRY_CAST(field_value AS BIGINT), NULL) AS as_id
    FROM summary_file_fields
)
SELECT case_id,
       max(as_time) FILTER (field_name = 'Timestamp') AS event_ts,
       max(as_number) FILTER (field_name = 'Latitude' AND isfinite(as_number)) AS event_lat,
       max(as_number) FILTER (field_name = 'Longitude' AND isfinite(as_number)) AS event_lon,
       max(as_id) FILTER (field_name = 'Vessel A MMSI') AS mmsi_a,
       max(as_id) FILTER (field_name = 'Vessel B MMSI') AS mmsi_b,
       event_ts IS NOT NULL AND event_lat IS NOT NULL AND event_lon IS NOT NULL AS usable
FROM typed
GROUP BY case_id
