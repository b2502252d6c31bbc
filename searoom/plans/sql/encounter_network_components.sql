-- uses: encounter_candidates
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([mmsi_1, mmsi_2]) AS mmsi, unnest([mmsi_2, mmsi_1]) AS other
    FROM encounter_candidates
), reachable AS (
    SELECT mmsi, mmsi AS origin FROM links
    UNION
    SELECT other, origin FROM reachable JOIN links USING (mmsi)
), members AS (
    SELECT mmsi, min(origin) AS component_id FROM reachable GROUP BY mmsi
)
SELECT mmsi, component_id, count(*) OVER whole AS component_size,
       (sum(count(*)) OVER whole // 2)::BIGINT AS n_links
FROM members JOIN links USING (mmsi)
GROUP BY mmsi, component_id
WINDOW whole AS (PARTITION BY component_id)
