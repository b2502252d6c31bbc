-- Track points with the vessel's point before, the step from there and the time of the next point.
-- uses: track_points
SELECT *,
       date_diff('second', prev.ts, ts) AS step_s,
       3440.065 * central_angle(prev.latitude, prev.longitude, latitude, longitude) AS step_nm,
       step_nm / (step_s / 3600) AS step_kn
FROM (
    SELECT *, lag(point) OVER track AS prev, lead(ts) OVER track AS next_ts
    FROM (SELECT mmsi, ts, latitude, longitude, sog, cog FROM track_points) point
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
)
