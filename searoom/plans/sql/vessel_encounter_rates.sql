-- uses: bucketed_positions, encounter_episodes
SELECT mmsi, active_minutes, count(start_ts) AS n_episodes,
       count(DISTINCT mmsi_1 + mmsi_2 - mmsi) AS n_partners, min(min_dist_m) AS min_dist_m,
       60 * n_episodes / active_minutes AS episodes_per_hour,
       rank() OVER (ORDER BY n_episodes DESC) AS rank_no
FROM (SELECT mmsi, count(DISTINCT time_bucket) AS active_minutes FROM bucketed_positions GROUP BY mmsi)
LEFT JOIN encounter_episodes ON mmsi IN (mmsi_1, mmsi_2)
GROUP BY mmsi, active_minutes
