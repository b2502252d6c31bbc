-- uses: track_steps
WITH numbered AS (
    SELECT *, count(*) FILTER (sog >= 0.5 OR step_s > 1800) OVER (PARTITION BY mmsi ORDER BY ts) AS run
    FROM track_steps
), stops AS (
    SELECT mmsi, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points,
           list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
           list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
    FROM numbered
    WHERE sog < 0.5
    GROUP BY mmsi, run
    HAVING epoch(end_ts - start_ts) >= 600
)
SELECT *, (
    SELECT first(port_id ORDER BY dist_m, port_id)
    FROM (SELECT *, 6371000 * central_angle(s.latitude, s.longitude, p.latitude, p.longitude) AS dist_m
          FROM ports p)
    WHERE dist_m <= radius_m
) AS port_id
FROM stops s
