-- uses: valid_rows
WITH counted AS (
    SELECT area_id, mmsi, sog,
           time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid_rows
    JOIN watch_areas ON 3440.065 * central_angle(center_lat, center_lon, latitude, longitude) <= radius_nm
    WHERE timely AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT area_id, window_start, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT mmsi) FILTER (sog BETWEEN 5 AND 102.2) AS n_under_way
FROM counted
GROUP BY ALL
