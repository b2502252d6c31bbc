-- uses: clean_positions, closest_encounter
SELECT mmsi, vessel_name, ts, latitude, longitude, sog
FROM clean_positions
JOIN closest_encounter ON mmsi IN (mmsi_a, mmsi_b) AND abs(date_diff('second', ts_a, ts)) <= 600
