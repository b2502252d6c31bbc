-- Every two clean reports of different vessels in one minute, however far apart.
-- uses: bucketed_positions
SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.vessel_name AS vessel_1, b.vessel_name AS vessel_2,
       a.time_bucket, a.ts AS time_1, b.ts AS time_2,
       a.latitude AS lat_1, a.longitude AS lon_1, b.latitude AS lat_2, b.longitude AS lon_2,
       if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) AS course_diff,
       6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m,
       a.sog AS sog_1, b.sog AS sog_2, a.cog AS cog_1, b.cog AS cog_2,
       abs(a.grid_lat - b.grid_lat) <= 1 AND abs(a.grid_lon - b.grid_lon) <= 1 AS adjacent
FROM bucketed_positions a
JOIN bucketed_positions b ON a.time_bucket = b.time_bucket AND a.mmsi < b.mmsi
