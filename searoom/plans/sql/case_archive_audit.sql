-- uses: case_events, parsed_case_tracks
WITH contents AS (
    SELECT case_id, count(*) AS n_rows,
           list_sort(list_distinct(list(mmsi))) AS vessels,
           bool_or(abs(date_diff('second', event_ts, ts)) > 600) AS strays,
           bool_and(drawable) AS drawable
    FROM parsed_case_tracks LEFT JOIN case_events USING (case_id)
    GROUP BY case_id
)
SELECT case_id, coalesce(n_rows, 0) AS n_track_rows,
       CASE WHEN summary_text IS NULL THEN 'no_summary'
            WHEN n_rows IS NULL THEN 'no_tracks'
            WHEN usable IS NOT TRUE OR mmsi_a IS NULL OR mmsi_b IS NULL THEN 'bad_summary'
            WHEN vessels <> list_sort(list_distinct([mmsi_a, mmsi_b])) THEN 'other_vessels'
            WHEN strays THEN 'outside_window'
            WHEN NOT drawable THEN 'damaged_rows'
            ELSE 'ok' END AS finding
FROM case_summaries LEFT JOIN case_events USING (case_id) FULL JOIN contents USING (case_id)
