-- uses: top_encounters
SELECT mmsi_1 AS mmsi_a, mmsi_2 AS mmsi_b, vessel_1 AS name_a, vessel_2 AS name_b,
       time_1 AS ts_a, time_2 AS ts_b,
       lat_1 AS lat_a, lon_1 AS lon_a, lat_2 AS lat_b, lon_2 AS lon_b, dist_m,
       (lat_1 + lat_2) / 2 AS event_lat, (lon_1 + lon_2) / 2 AS event_lon
FROM top_encounters
WHERE rank_no = 1
