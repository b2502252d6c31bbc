-- uses: clean_positions
WITH latest AS (
    SELECT mmsi, date_trunc('minute', ts) AS minute_ts, latitude, longitude
    FROM clean_positions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mmsi, minute_ts ORDER BY (ts, latitude, longitude) DESC)
), neighbours AS (
    SELECT a.mmsi, minute_ts, b.mmsi AS other,
           6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m
    FROM latest a JOIN latest b USING (minute_ts)
    WHERE a.mmsi <> b.mmsi AND dist_m <= 1852
)
SELECT mmsi, minute_ts, count(other) AS n_neighbours,
       first(other ORDER BY dist_m, other) AS nearest_mmsi, min(dist_m) AS nearest_m
FROM latest LEFT JOIN neighbours USING (mmsi, minute_ts)
GROUP BY ALL
