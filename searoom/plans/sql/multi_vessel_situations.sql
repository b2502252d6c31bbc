-- uses: encounter_episodes
WITH RECURSIVE sides AS (
    SELECT *, unnest([mmsi_1, mmsi_2]) AS mmsi
    FROM (SELECT *, row_number() OVER (ORDER BY start_ts, mmsi_1, mmsi_2) AS id FROM encounter_episodes)
), links AS (
    SELECT a.id, b.id AS other
    FROM sides a JOIN sides b USING (mmsi)
    WHERE epoch(a.start_ts - b.end_ts) <= 300 AND epoch(b.start_ts - a.end_ts) <= 300
), reachable AS (
    SELECT id, id AS origin FROM sides
    UNION
    SELECT other, origin FROM reachable JOIN links USING (id)
)
SELECT min(start_ts) AS start_ts,
       arg_min(mmsi_1, id) AS first_mmsi_1, arg_min(mmsi_2, id) AS first_mmsi_2,
       max(end_ts) AS end_ts, count(DISTINCT id) AS n_episodes, count(DISTINCT mmsi) AS n_vessels,
       min(min_dist_m) AS min_dist_m
FROM sides JOIN (SELECT id, min(origin) AS situation FROM reachable GROUP BY id) USING (id)
GROUP BY situation
HAVING n_vessels >= 3
