-- uses: encounter_episodes, track_steps
WITH asked AS (
    SELECT *, unnest([mmsi_1, mmsi_2]) AS mmsi
    FROM (SELECT mmsi_1, mmsi_2, start_ts, closest_ts + to_seconds(unnest(range(-120, 121))) AS moment
          FROM encounter_episodes)
), known AS (
    SELECT asked.*,
           epoch(moment - prev.ts) / step_s AS part,
           (longitude - prev.longitude + 540) % 360 - 180 AS eastward,
           if(moment = ts, latitude, prev.latitude + (latitude - prev.latitude) * part) AS lat,
           if(moment = ts, longitude, (prev.longitude + eastward * part + 540) % 360 - 180) AS lon
    FROM asked ASOF JOIN track_steps ON asked.mmsi = track_steps.mmsi AND moment <= ts
    WHERE moment = ts OR (step_s <= 600 AND step_kn <= 45)
), distances AS (
    SELECT mmsi_1, mmsi_2, start_ts, moment,
           6371000 * central_angle(a.lat, a.lon, b.lat, b.lon) AS dist_m,
           min(dist_m) OVER (PARTITION BY mmsi_1, mmsi_2, start_ts) AS least_m
    FROM known a JOIN known b USING (mmsi_1, mmsi_2, start_ts, moment)
    WHERE a.mmsi < b.mmsi
)
SELECT mmsi_1, mmsi_2, start_ts, min_dist_m AS reported_dist_m, count(moment)::INT AS n_seconds,
       min(moment) FILTER (dist_m <= least_m + 0.001) AS aligned_ts, min(dist_m) AS aligned_dist_m
FROM encounter_episodes LEFT JOIN distances USING (mmsi_1, mmsi_2, start_ts)
GROUP BY ALL
