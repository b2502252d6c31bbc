-- uses: parsed_reports
WITH repeats AS (
    SELECT file_date
    FROM ais_reports
    QUALIFY 1 < row_number() OVER (
        PARTITION BY ts_text, type_of_mobile, mmsi, latitude, longitude, navigational_status,
                     rot, sog, cog, heading, imo, callsign, vessel_name, ship_type
        ORDER BY file_date)
), located AS (
    SELECT * FROM parsed_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), conflicting AS (
    SELECT a.file_date
    FROM located a SEMI JOIN located b
      ON a.mmsi = b.mmsi AND a.ts = b.ts AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
)
SELECT file_date, count(*) AS n_rows,
       count(*) FILTER (ts IS NULL) AS n_unreadable,
       count(*) FILTER (ts::DATE = file_date) AS n_on_time,
       count(*) FILTER (ts::DATE < file_date) AS n_late,
       count(*) FILTER (ts::DATE > file_date) AS n_ahead,
       (max(file_date - ts::DATE) FILTER (ts::DATE < file_date))::INT AS max_days_late,
       (SELECT count(*) FROM repeats r WHERE r.file_date = p.file_date) AS n_repeats,
       (SELECT count(*) FROM conflicting c WHERE c.file_date = p.file_date) AS n_conflicting
FROM parsed_reports p
GROUP BY file_date
