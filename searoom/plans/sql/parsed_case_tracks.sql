-- Archived track rows with their time read strictly, and whether each can be drawn.
SELECT *,
       if(regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
          try_strptime(ts_text, '%Y-%m-%d %H:%M:%S'), NULL) AS ts,
       coalesce(mmsi IS NOT NULL AND ts IS NOT NULL AND isfinite(latitude) AND isfinite(longitude),
                false) AS drawable
FROM case_tracks
