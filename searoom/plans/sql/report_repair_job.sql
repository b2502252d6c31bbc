-- uses: parsed_reports, valid_rows, track_points
WITH owners AS (
    SELECT callsign, min(mmsi) AS owner FROM valid_rows
    WHERE callsign NOT IN ('', 'Unknown')
    GROUP BY callsign HAVING count(DISTINCT mmsi) = 1
), mended AS (
    SELECT *, row_number() OVER () AS row_no,
           if(regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
              try_strptime(ts_text, '%Y-%m-%d %H:%M:%S'), NULL) AS iso_ts,
           coalesce(ts, iso_ts) < '2021-01-01' AS rolled,
           coalesce(ts, iso_ts) + to_days(if(rolled, 7168, 0)) AS new_ts,
           coalesce(mmsi, owner) AS new_mmsi,
           concat_ws(',', if(ts IS NULL, 'time_format', NULL), if(rolled, 'rollover', NULL),
                     if(mmsi IS NULL, 'id', NULL), if(sog IS NULL, 'speed', NULL)) AS repairs
    FROM parsed_reports LEFT JOIN owners USING (callsign)
    WHERE repairs <> ''
), with_speed AS (
    SELECT m.*, coalesce(m.sog, p.sog) AS new_sog
    FROM mended m LEFT JOIN track_points p ON p.mmsi = new_mmsi AND abs(epoch(p.ts - new_ts)) <= 60
    QUALIFY 1 = row_number() OVER (PARTITION BY row_no ORDER BY abs(epoch(p.ts - new_ts)), p.ts)
)
SELECT new_mmsi AS mmsi, new_ts AS ts, latitude, longitude, new_sog AS sog, cog,
       navigational_status, vessel_name, ship_type, repairs
FROM with_speed
WHERE new_ts >= '2021-12-01' AND new_ts < '2022-01-01'
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND new_sog IS NOT NULL
  AND new_mmsi BETWEEN 200000000 AND 799999999
  AND type_of_mobile IN ('Class A', 'Class B')
