-- uses: encounter_episodes, vessel_registry_upsert
WITH kinds AS (SELECT mmsi, coalesce(ship_type, 'Unknown') AS kind FROM vessel_registry_upsert)
SELECT least(a.kind, b.kind) AS type_a, greatest(a.kind, b.kind) AS type_b,
       count(*) AS n_episodes, count(DISTINCT (mmsi_1, mmsi_2)) AS n_vessel_pairs,
       min(e.min_dist_m) AS min_dist_m, median(e.min_dist_m) AS median_dist_m
FROM encounter_episodes e JOIN kinds a ON a.mmsi = mmsi_1 JOIN kinds b ON b.mmsi = mmsi_2
GROUP BY ALL
