-- uses: episodes_per_cell
WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY grid_lat, grid_lon) AS id
    FROM episodes_per_cell
    WHERE n_episodes > (SELECT avg(n_episodes) FROM episodes_per_cell)
), links AS (
    SELECT a.id, b.id AS other
    FROM hot a JOIN hot b ON abs(a.grid_lat - b.grid_lat) <= 1 AND abs(a.grid_lon - b.grid_lon) <= 1
), reachable AS (
    SELECT id, id AS origin FROM hot
    UNION
    SELECT other, origin FROM reachable JOIN links USING (id)
), totalled AS (
    SELECT *, count(*) OVER whole AS hotspot_cells, (sum(n_episodes) OVER whole)::BIGINT AS hotspot_episodes
    FROM hot JOIN (SELECT id, min(origin) AS hotspot FROM reachable GROUP BY id) USING (id)
    WINDOW whole AS (PARTITION BY hotspot)
)
SELECT grid_lat, grid_lon, n_episodes,
       dense_rank() OVER (ORDER BY hotspot_episodes DESC, hotspot)::INT AS hotspot_no,
       hotspot_cells, hotspot_episodes
FROM totalled
