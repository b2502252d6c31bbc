-- uses: encounter_episodes, track_points
WITH vessels AS (
    SELECT mmsi_1, mmsi_2, start_ts, closest_ts, unnest([mmsi_1, mmsi_2]) AS mmsi FROM encounter_episodes
), last_seen AS (
    SELECT * FROM vessels JOIN track_points USING (mmsi)
    WHERE cog IS NOT NULL AND epoch(start_ts - ts) BETWEEN 60 AND 600
    QUALIFY ts = max(ts) OVER (PARTITION BY mmsi_1, mmsi_2, start_ts, mmsi)
), advanced AS (
    SELECT mmsi_1, mmsi_2, start_ts, mmsi, cog, radians(latitude) AS from_lat,
           sog * 1852 / 3600 * epoch(later_ts - ts) / 6371000 AS arc,
           asin(sin(from_lat) * cos(arc) + cos(from_lat) * sin(arc) * cos(radians(cog))) AS lat,
           radians(longitude) + atan2(sin(radians(cog)) * sin(arc) * cos(from_lat),
                                      cos(arc) - sin(from_lat) * sin(lat)) AS lon
    FROM (SELECT *, max(ts) OVER (PARTITION BY mmsi_1, mmsi_2, start_ts) AS later_ts FROM last_seen)
), sightings AS (
    SELECT mmsi_1, mmsi_2, start_ts, a.mmsi,
           (degrees(atan2(sin(b.lon - a.lon) * cos(b.lat),
                          cos(a.lat) * sin(b.lat) - sin(a.lat) * cos(b.lat) * cos(b.lon - a.lon)))
            - a.cog + 720) % 360 AS bearing,
           bearing > 112.5 AND bearing < 247.5 AS sees_astern,
           bearing <= 112.5 AS sees_to_starboard
    FROM advanced a JOIN advanced b USING (mmsi_1, mmsi_2, start_ts)
    WHERE a.lat <> b.lat OR a.lon <> b.lon
), sides AS (
    SELECT *, CASE WHEN bearing IS NULL THEN 'unknown'
                   WHEN bool_and(sees_astern) OVER episode THEN 'passing'
                   WHEN bool_or(sees_astern) OVER episode THEN 'overtaking'
                   WHEN bool_and(bearing <= 10 OR bearing >= 350) OVER episode THEN 'head_on'
                   WHEN sum(sees_to_starboard::INT) OVER episode = 1 THEN 'crossing'
                   ELSE 'passing' END AS situation
    FROM vessels LEFT JOIN sightings USING (mmsi_1, mmsi_2, start_ts, mmsi)
    WINDOW episode AS (PARTITION BY mmsi_1, mmsi_2, start_ts)
), changes AS (
    SELECT mmsi_1, mmsi_2, start_ts, mmsi, cog - first(cog) OVER approach AS apart,
           sog / nullif(first(sog) OVER approach, 0) AS kept
    FROM sides JOIN track_points USING (mmsi)
    WHERE epoch(closest_ts - ts) BETWEEN 0 AND 300
    WINDOW approach AS (PARTITION BY mmsi_1, mmsi_2, start_ts, mmsi ORDER BY cog IS NULL, ts)
), turns AS (
    SELECT *, apart + CASE WHEN apart > 180 THEN -360 WHEN apart < -180 THEN 360 ELSE 0 END AS turn
    FROM changes
), conduct AS (
    SELECT mmsi_1, mmsi_2, start_ts, mmsi,
           max(turn) AS starboard_deg, abs(min(turn)) AS port_deg, min(kept) AS speed_kept
    FROM turns
    GROUP BY ALL
)
SELECT mmsi_1, mmsi_2, start_ts, mmsi, starboard_deg, port_deg, speed_kept, situation,
       CASE situation
           WHEN 'head_on' THEN 'give_way'
           WHEN 'overtaking' THEN if(sees_astern, 'stand_on', 'give_way')
           WHEN 'crossing' THEN if(sees_to_starboard, 'give_way', 'stand_on')
           WHEN 'passing' THEN 'none'
           ELSE 'unknown' END AS role,
       CASE WHEN starboard_deg IS NULL THEN 'unknown'
            WHEN starboard_deg >= 15 AND starboard_deg >= port_deg THEN 'turned_to_starboard'
            WHEN port_deg >= 15 THEN 'turned_to_port'
            WHEN speed_kept <= 0.75 THEN 'slowed'
            ELSE 'held_on' END AS action
FROM sides LEFT JOIN conduct USING (mmsi_1, mmsi_2, start_ts, mmsi)
