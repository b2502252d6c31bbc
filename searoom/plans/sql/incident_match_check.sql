-- uses: valid_reports, area_positions, clean_positions, encounter_episodes
WITH matched AS (
    SELECT incident_id, mmsi_a, mmsi_b, event_ts, closest_ts, min_dist_m
    FROM incident_reports
    LEFT JOIN encounter_episodes
      ON mmsi_1 = least(mmsi_a, mmsi_b) AND mmsi_2 = greatest(mmsi_a, mmsi_b)
     AND abs(epoch(closest_ts - event_ts)) <= 600
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id ORDER BY abs(epoch(closest_ts - event_ts)), closest_ts)
)
SELECT incident_id,
       CASE WHEN event_ts IS NULL OR (mmsi_a <> mmsi_b) IS NOT TRUE THEN 'incomplete'
            WHEN closest_ts IS NOT NULL THEN 'found'
            WHEN (SELECT count(DISTINCT mmsi) FROM valid_reports
                  WHERE mmsi IN (mmsi_a, mmsi_b) AND abs(epoch(ts - event_ts)) <= 600) < 2
                THEN 'not_heard'
            WHEN (SELECT count(DISTINCT mmsi) FROM area_positions
                  WHERE mmsi IN (mmsi_a, mmsi_b) AND abs(epoch(ts - event_ts)) <= 600) < 2
                THEN 'outside_area'
            WHEN (SELECT count(DISTINCT mmsi) FROM clean_positions
                  WHERE mmsi IN (mmsi_a, mmsi_b) AND abs(epoch(ts - event_ts)) <= 600) < 2
                THEN 'cleaned_away'
            ELSE 'no_encounter' END AS outcome,
       closest_ts, min_dist_m
FROM matched
