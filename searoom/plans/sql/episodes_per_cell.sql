-- The number of episodes in each map cell, and the closest of them.
-- uses: encounter_episodes
SELECT floor(latitude / 0.05::DOUBLE)::INT AS grid_lat,
       floor(longitude / 0.05::DOUBLE)::INT AS grid_lon,
       count(*) AS n_episodes, min(min_dist_m) AS min_dist_m
FROM encounter_episodes
GROUP BY ALL
