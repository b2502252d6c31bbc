-- uses: valid_rows, area_rows
WITH heard AS (
    SELECT mmsi, ts, lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS resumed_ts,
           max(ts) OVER () AS feed_end
    FROM (SELECT DISTINCT mmsi, ts FROM valid_rows WHERE timely)
)
SELECT mmsi, ts AS last_ts, resumed_ts
FROM heard SEMI JOIN (FROM area_rows WHERE timely AND sog BETWEEN 5 AND 102.2) USING (mmsi, ts)
WHERE epoch(coalesce(resumed_ts, feed_end) - ts) > 900
