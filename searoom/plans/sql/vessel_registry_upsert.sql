-- uses: valid_rows
SELECT mmsi,
       last(trim(vessel_name, ' ') ORDER BY ts, trim(vessel_name, ' '))
           FILTER (trim(vessel_name, ' ') NOT IN ('', 'Unknown', 'Undefined')) AS vessel_name,
       last(trim(ship_type, ' ') ORDER BY ts, trim(ship_type, ' '))
           FILTER (trim(ship_type, ' ') NOT IN ('', 'Unknown', 'Undefined')) AS ship_type,
       last(trim(imo, ' ') ORDER BY ts, trim(imo, ' '))
           FILTER (trim(imo, ' ') NOT IN ('', 'Unknown', 'Undefined')) AS imo,
       last(trim(callsign, ' ') ORDER BY ts, trim(callsign, ' '))
           FILTER (trim(callsign, ' ') NOT IN ('', 'Unknown', 'Undefined')) AS callsign,
       min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_reports
FROM valid_rows
GROUP BY mmsi
