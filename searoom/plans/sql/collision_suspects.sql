-- uses: encounter_episodes, time_aligned_separation, encounter_aftermath, rescue_responses
WITH signs AS (
    SELECT mmsi_1, mmsi_2, start_ts, closest_ts, latitude, longitude, min_dist_m, aligned_dist_m,
           coalesce(aligned_dist_m <= 50, false) AS touched,
           bool_or(outcome = 'slowed') AS slowed,
           bool_or(outcome = 'silent') AS fell_silent,
           count(responder_mmsi) > 0 AS attended
    FROM encounter_episodes
    JOIN time_aligned_separation USING (mmsi_1, mmsi_2, start_ts)
    JOIN encounter_aftermath USING (mmsi_1, mmsi_2, start_ts)
    LEFT JOIN rescue_responses USING (mmsi_1, mmsi_2, start_ts)
    GROUP BY ALL
)
SELECT *, touched::INTEGER + slowed::INTEGER + fell_silent::INTEGER + attended::INTEGER AS n_signs
FROM signs
WHERE n_signs >= 2
