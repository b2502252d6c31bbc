-- uses: area_rows
WITH stepped AS (
    SELECT *,
           3440.065 * central_angle(prev_lat, prev_lon, latitude, longitude) AS step_nm,
           if(ts > prev_ts, step_nm / (date_diff('second', prev_ts, ts) / 3600), 0) AS implied_speed_kn,
           implied_speed_kn <= 45 AS plausible
    FROM (
        SELECT *, lag(ts) OVER track AS prev_ts,
               lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
        FROM area_rows
        WINDOW track AS (
            PARTITION BY file_date, mmsi
            ORDER BY ts, latitude, longitude, sog, cog NULLS FIRST,
                     navigational_status NULLS FIRST, vessel_name NULLS FIRST, ship_type NULLS FIRST)
    )
), clean AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts
    FROM stepped
    WHERE plausible AND NOT excluded_status
    QUALIFY avg(sog) OVER (PARTITION BY file_date, mmsi) >= 1 AND sog >= 0.5 AND NOT service
), pairs AS (
    SELECT file_date, a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.ts AS time_1, b.ts AS time_2,
           6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m
    FROM clean a JOIN clean b USING (file_date, minute_ts)
    WHERE a.mmsi < b.mmsi AND a.sog >= 5 AND b.sog >= 5 AND dist_m <= 500
      AND if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) >= 20
), closest AS (
    FROM pairs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_date ORDER BY dist_m, mmsi_1, mmsi_2, time_1, time_2)
)
SELECT s.file_date,
       (SELECT count(*) FROM clean WHERE file_date = s.file_date) AS n_clean,
       (SELECT count(DISTINCT (mmsi_1, mmsi_2, time_1, time_2)) FROM pairs
        WHERE file_date = s.file_date) AS n_candidates,
       mmsi_1, mmsi_2, time_1 AS event_ts, dist_m
FROM (SELECT DISTINCT file_date FROM ais_reports) s LEFT JOIN closest USING (file_date)
