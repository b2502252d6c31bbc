-- uses: closest_encounter
SELECT unnest(range(3, 11))::INT AS line_no,
       unnest([
           'Vessel A MMSI: ' || mmsi_a,
           'Vessel A Name: ' || coalesce(name_a, 'None'),
           'Vessel B MMSI: ' || mmsi_b,
           'Vessel B Name: ' || coalesce(name_b, 'None'),
           'Timestamp: ' || strftime(ts_a, '%Y-%m-%d %H:%M:%S'),
           printf('Latitude: %.6f', event_lat),
           printf('Longitude: %.6f', event_lon),
           printf('Min distance: %.1f m', dist_m)]) AS line_text
FROM closest_encounter
