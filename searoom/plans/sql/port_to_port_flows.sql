-- uses: stationary_stops
WITH legs AS (
    SELECT mmsi, lag(port_id) OVER calls AS from_port_id, port_id AS to_port_id,
           epoch(start_ts - lag(end_ts) OVER calls) / 3600 AS duration
    FROM stationary_stops
    WHERE port_id IS NOT NULL
    WINDOW calls AS (PARTITION BY mmsi ORDER BY start_ts)
)
SELECT from_port_id, to_port_id, count(*) AS n_passages, count(DISTINCT mmsi) AS n_vessels,
       median(duration) AS median_hours
FROM legs
WHERE from_port_id <> to_port_id AND duration <= 24
GROUP BY ALL
