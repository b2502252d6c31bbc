-- uses: track_steps
WITH numbered AS (
    SELECT *, row_number() OVER track AS point_no, count(*) FILTER (step_s > 1800) OVER track AS segment
    FROM track_steps
    WINDOW track AS (PARTITION BY mmsi ORDER BY ts)
), inside AS (
    SELECT *, 3440.065 * central_angle(center_lat, center_lon, latitude, longitude) AS centre_nm,
           point_no - row_number() OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS points_outside
    FROM numbered
    JOIN watch_areas ON 3440.065 * central_angle(center_lat, center_lon, latitude, longitude) <= radius_nm
)
SELECT area_id, mmsi, min(ts) AS entered_ts, max(ts) AS last_ts, count(*) AS n_points,
       min(centre_nm) AS nearest_nm,
       last(coalesce(epoch(next_ts - ts) <= 1800, false) ORDER BY ts) AS seen_leaving
FROM inside
GROUP BY area_id, mmsi, segment, points_outside
