-- uses: case_events, parsed_case_tracks
SELECT case_id, mmsi,
       coalesce(first(vessel_name ORDER BY ts, latitude, longitude, vessel_name) FILTER (vessel_name <> ''),
                mmsi::VARCHAR) || ' (' || mmsi || ')' AS label,
       count(*) AS n_points,
       first(latitude ORDER BY ts, latitude, longitude) AS start_lat,
       first(longitude ORDER BY ts, latitude, longitude) AS start_lon,
       last(latitude ORDER BY ts, latitude, longitude) AS end_lat,
       last(longitude ORDER BY ts, latitude, longitude) AS end_lon,
       event_ts, event_lat, event_lon, 1 / cos(radians(event_lat)) AS aspect
FROM parsed_case_tracks JOIN case_events USING (case_id)
WHERE drawable AND usable
GROUP BY case_id, mmsi, event_ts, event_lat, event_lon
