-- uses: encounter_episodes, clean_positions
WITH around AS (
    SELECT mmsi_1, mmsi_2, start_ts, mmsi, ts, vessel_name,
           6371000 * central_angle(e.latitude, e.longitude, p.latitude, p.longitude) AS dist_m
    FROM encounter_episodes e
    JOIN clean_positions p
      ON ts BETWEEN closest_ts - INTERVAL 600 SECONDS AND closest_ts + INTERVAL 600 SECONDS
)
SELECT mmsi_1, mmsi_2, start_ts, mmsi, if(mmsi IN (mmsi_1, mmsi_2), 'party', 'witness') AS role,
       first(vessel_name ORDER BY ts, vessel_name) FILTER (vessel_name IS NOT NULL) AS vessel_name,
       count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts, min(dist_m) AS nearest_m
FROM around
GROUP BY mmsi_1, mmsi_2, start_ts, mmsi
HAVING role = 'party' OR nearest_m <= 9260
