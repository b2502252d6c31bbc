-- uses: track_steps, encounter_episodes
SELECT mmsi, ts,
       if(abs(cog - prev.cog) > 180, 360 - abs(cog - prev.cog), abs(cog - prev.cog)) AS turn_deg,
       prev.sog AS sog_before, sog AS sog_after,
       EXISTS (FROM encounter_episodes
               WHERE mmsi IN (mmsi_1, mmsi_2) AND abs(epoch(closest_ts - ts)) <= 300) AS near_encounter
FROM track_steps
WHERE step_s <= 60 AND prev.sog >= 5 AND (turn_deg >= 30 OR sog <= prev.sog / 2)
