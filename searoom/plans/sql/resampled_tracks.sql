-- uses: track_steps
WITH ticks AS (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(11))) AS tick FROM track_steps
), known AS (
    SELECT mmsi, tick, ts,
           epoch(tick - prev.ts) / step_s AS part,
           (longitude - prev.longitude + 540) % 360 - 180 AS eastward,
           if(tick = ts, latitude, prev.latitude + (latitude - prev.latitude) * part) AS lat,
           if(tick = ts, longitude, (prev.longitude + eastward * part + 540) % 360 - 180) AS lon
    FROM ticks
    WHERE tick = ts OR (tick > prev.ts AND step_s <= 600 AND step_kn <= 45)
)
SELECT mmsi, tick AS minute_ts, lat AS latitude, lon AS longitude, tick <> ts AS interpolated
FROM known
