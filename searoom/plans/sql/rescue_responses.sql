-- uses: valid_rows, encounter_episodes, track_points
WITH on_scene AS (
    SELECT mmsi_1, mmsi_2, start_ts, mmsi, ts, date_diff('second', closest_ts, ts) AS after_s,
           6371000 * central_angle(e.latitude, e.longitude, p.latitude, p.longitude) AS dist_m
    FROM encounter_episodes e
    JOIN track_points p ON ts > closest_ts AND ts <= closest_ts + INTERVAL 7200 SECONDS
    WHERE min_dist_m <= 100 AND dist_m <= 1852 AND mmsi NOT IN (mmsi_1, mmsi_2)
      AND mmsi IN (SELECT mmsi FROM valid_rows WHERE service)
)
SELECT mmsi_1, mmsi_2, start_ts, mmsi AS responder_mmsi, min(ts) AS arrival_ts,
       min(after_s) AS delay_s, count(*) AS n_points, min(dist_m) AS nearest_m
FROM on_scene
GROUP BY ALL
