-- uses: area_positions
SELECT mmsi, navigational_status, count(*) AS n_reports,
       count(*) FILTER (fast) AS n_conflicts, n_conflicts / n_reports AS conflict_share,
       min(ts) FILTER (fast) AS first_ts, max(ts) FILTER (fast) AS last_ts,
       max(sog) FILTER (fast) AS max_sog
FROM (SELECT *, sog BETWEEN 5 AND 102.2 AS fast FROM area_positions)
WHERE navigational_status IN ('At anchor', 'Moored', 'Aground')
GROUP BY mmsi, navigational_status
HAVING n_conflicts > 0
