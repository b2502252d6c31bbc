-- uses: area_rows
WITH searched AS (
    SELECT *, unnest(if(file_date <= '2021-12-15', ['old', 'new'], ['new'])) AS edition FROM area_rows
), stepped AS (
    SELECT *,
           3440.065 * central_angle(prev_lat, prev_lon, latitude, longitude) AS step_nm,
           if(ts > prev_ts, step_nm / (date_diff('second', prev_ts, ts) / 3600), 0) AS implied_speed_kn,
           implied_speed_kn <= 45 AS plausible
    FROM (
        SELECT *, lag(ts) OVER track AS prev_ts,
               lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
        FROM searched
        WINDOW track AS (
            PARTITION BY edition, mmsi
            ORDER BY ts, latitude, longitude, sog, cog NULLS FIRST,
                     navigational_status NULLS FIRST, vessel_name NULLS FIRST, ship_type NULLS FIRST)
    )
), clean AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts
    FROM stepped
    WHERE plausible AND NOT excluded_status
    QUALIFY avg(sog) OVER (PARTITION BY edition, mmsi) >= 1 AND sog >= 0.5 AND NOT service
), pairs AS (
    SELECT edition, a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.ts AS time_1, b.ts AS time_2,
           6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m,
           [a.latitude, a.longitude, b.latitude, b.longitude] AS places
    FROM clean a JOIN clean b USING (edition, minute_ts)
    WHERE a.mmsi < b.mmsi AND a.sog >= 5 AND b.sog >= 5 AND dist_m <= 500
      AND if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) >= 20
), candidates AS (
    FROM pairs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY edition, mmsi_1, mmsi_2, time_1, time_2 ORDER BY dist_m, places)
)
SELECT mmsi_1, mmsi_2, time_1, time_2,
       CASE WHEN o.dist_m IS NULL THEN 'added'
            WHEN n.dist_m IS NULL THEN 'removed'
            WHEN o.places <> n.places THEN 'moved'
            ELSE 'kept' END AS change_type,
       o.dist_m AS old_dist_m, n.dist_m AS new_dist_m
FROM (FROM candidates WHERE edition = 'old') o
FULL JOIN (FROM candidates WHERE edition = 'new') n USING (mmsi_1, mmsi_2, time_1, time_2)
