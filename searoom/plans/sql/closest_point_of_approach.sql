-- uses: bucketed_positions
WITH latest AS (
    SELECT *, sog * 1852 / 3600 * sin(radians(cog)) AS vx, sog * 1852 / 3600 * cos(radians(cog)) AS vy
    FROM bucketed_positions
    WHERE sog BETWEEN 5 AND 102.2 AND cog >= 0 AND cog < 360
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mmsi, time_bucket ORDER BY (ts, latitude, longitude, sog, cog) DESC)
), pairs AS (
    SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, greatest(a.ts, b.ts) AS later,
           (b.longitude - a.longitude) * 111194.9 * cos(radians((a.latitude + b.latitude) / 2)) AS x0,
           (b.latitude - a.latitude) * 111194.9 AS y0,
           x0 + b.vx * epoch(later - b.ts) - a.vx * epoch(later - a.ts) AS x,
           y0 + b.vy * epoch(later - b.ts) - a.vy * epoch(later - a.ts) AS y,
           b.vx - a.vx AS dx, b.vy - a.vy AS dy
    FROM latest a JOIN latest b ON a.time_bucket = b.time_bucket AND a.mmsi < b.mmsi
)
SELECT mmsi_1, mmsi_2, later AS ts, sqrt(x * x + y * y) AS range_m,
       -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0) AS tcpa_s,
       sqrt(pow(x + dx * tcpa_s, 2) + pow(y + dy * tcpa_s, 2)) AS cpa_m
FROM pairs
WHERE sqrt(x0 * x0 + y0 * y0) <= 1852 AND tcpa_s > 0 AND tcpa_s <= 600 AND cpa_m <= 500
