-- uses: valid_reports
WITH named AS (
    SELECT mmsi, ts,
           trim(translate(vessel_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                ' @') AS name
    FROM valid_reports
), changes AS (
    SELECT mmsi, ts, max(name) AS vessel_name
    FROM named
    WHERE name NOT IN ('', 'UNKNOWN')
    GROUP BY mmsi, ts
    QUALIFY vessel_name IS DISTINCT FROM lag(vessel_name) OVER (PARTITION BY mmsi ORDER BY ts)
)
SELECT mmsi, (row_number() OVER history)::INT AS version_no, vessel_name,
       ts AS valid_from, lead(ts) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY mmsi ORDER BY ts)
