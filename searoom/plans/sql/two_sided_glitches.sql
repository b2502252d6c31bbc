-- uses: area_positions
WITH linked AS (
    SELECT *, lag(fix) OVER (PARTITION BY mmsi ORDER BY ts, latitude, longitude) AS prev
    FROM (SELECT DISTINCT mmsi, ts, latitude, longitude FROM area_positions) fix
), speeds AS (
    SELECT mmsi, ts, latitude, longitude,
           3440.065 * central_angle(prev.latitude, prev.longitude, latitude, longitude)
               / (greatest(date_diff('second', prev.ts, ts), 1) / 3600) AS speed_in_kn
    FROM linked
)
SELECT *,
       lead(speed_in_kn) OVER (PARTITION BY mmsi ORDER BY ts, latitude, longitude) AS speed_out_kn,
       coalesce(speed_out_kn > 45, false) AS glitch
FROM speeds
QUALIFY speed_in_kn > 45
