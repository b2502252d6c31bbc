-- uses: encounter_episodes, track_points
WITH last_seen AS (
    SELECT mmsi_1, mmsi_2, start_ts, mmsi, radians(latitude) AS lat, radians(longitude) AS lon, cog
    FROM (SELECT mmsi_1, mmsi_2, start_ts, unnest([mmsi_1, mmsi_2]) AS mmsi FROM encounter_episodes)
    JOIN track_points USING (mmsi)
    WHERE cog IS NOT NULL AND epoch(start_ts - ts) BETWEEN 60 AND 600
    QUALIFY ts = max(ts) OVER (PARTITION BY mmsi_1, mmsi_2, start_ts, mmsi)
), sightings AS (
    SELECT mmsi_1, mmsi_2, start_ts, a.mmsi,
           (degrees(atan2(sin(b.lon - a.lon) * cos(b.lat),
                          cos(a.lat) * sin(b.lat) - sin(a.lat) * cos(b.lat) * cos(b.lon - a.lon)))
            - a.cog + 720) % 360 AS bearing
    FROM last_seen a JOIN last_seen b USING (mmsi_1, mmsi_2, start_ts)
    WHERE a.lat <> b.lat OR a.lon <> b.lon
)
SELECT mmsi_1, mmsi_2, start_ts,
       max(bearing) FILTER (mmsi = mmsi_1) AS bearing_1,
       max(bearing) FILTER (mmsi = mmsi_2) AS bearing_2,
       CASE WHEN bearing_1 IS NULL THEN 'unknown'
            WHEN bool_or(bearing > 112.5 AND bearing < 247.5) THEN 'overtaking'
            WHEN bool_and(bearing <= 10 OR bearing >= 350) THEN 'head_on'
            ELSE 'crossing' END AS situation
FROM encounter_episodes LEFT JOIN sightings USING (mmsi_1, mmsi_2, start_ts)
GROUP BY mmsi_1, mmsi_2, start_ts
