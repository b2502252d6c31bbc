-- The reports in the area with the step from each vessel's report before.
-- uses: area_rows
SELECT *,
       3440.065 * central_angle(prev_lat, prev_lon, latitude, longitude) AS step_nm,
       if(ts > prev_ts, step_nm / (date_diff('second', prev_ts, ts) / 3600), 0) AS implied_speed_kn,
       implied_speed_kn <= 45 AS plausible
FROM (
    SELECT *, lag(ts) OVER track AS prev_ts,
           lag(latitude) OVER track AS prev_lat, lag(longitude) OVER track AS prev_lon
    FROM area_rows
    WINDOW track AS (
        PARTITION BY mmsi
        ORDER BY ts, latitude, longitude, sog, cog NULLS FIRST,
                 navigational_status NULLS FIRST, vessel_name NULLS FIRST, ship_type NULLS FIRST)
)
