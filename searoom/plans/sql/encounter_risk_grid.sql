-- uses: bucketed_positions, episodes_per_cell
WITH traffic AS (
    SELECT grid_lat, grid_lon, count(DISTINCT (mmsi, time_bucket)) AS n_minutes
    FROM bucketed_positions
    GROUP BY ALL
)
SELECT grid_lat, grid_lon, coalesce(n_minutes, 0) AS vessel_minutes,
       coalesce(e.n_episodes, 0) AS n_episodes,
       1000 * coalesce(e.n_episodes, 0) / n_minutes AS episodes_per_1000_minutes, min_dist_m
FROM traffic FULL JOIN episodes_per_cell e USING (grid_lat, grid_lon)
