-- uses: encounter_episodes, track_points
WITH around AS (
    SELECT mmsi_1, mmsi_2, start_ts, e.mmsi, sog, epoch(ts - closest_ts) AS offset_s
    FROM (SELECT *, unnest([mmsi_1, mmsi_2]) AS mmsi FROM encounter_episodes) e
    LEFT JOIN track_points p ON e.mmsi = p.mmsi
)
SELECT mmsi_1, mmsi_2, start_ts, mmsi,
       count(*) FILTER (offset_s BETWEEN -600 AND -1) AS n_before,
       avg(sog) FILTER (offset_s BETWEEN -600 AND -1) AS sog_before,
       count(*) FILTER (offset_s BETWEEN 121 AND 600) AS n_after,
       avg(sog) FILTER (offset_s BETWEEN 121 AND 600) AS sog_after,
       CASE WHEN n_after = 0 THEN 'silent'
            WHEN sog_after < sog_before / 2 THEN 'slowed'
            ELSE 'carried_on' END AS outcome
FROM around
GROUP BY mmsi_1, mmsi_2, start_ts, mmsi
