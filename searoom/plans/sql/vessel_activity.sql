-- uses: stepped_rows, clean_positions
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY mmsi
        ORDER BY ts, latitude, longitude, sog, cog NULLS FIRST,
                 navigational_status NULLS FIRST, vessel_name NULLS FIRST, ship_type NULLS FIRST) AS n
    FROM stepped_rows
)
SELECT mmsi,
       coalesce(arg_min(vessel_name, n) FILTER (vessel_name IS NOT NULL), mmsi::VARCHAR) AS display_name,
       count(*) AS n_reports,
       count(*) FILTER (NOT plausible) AS n_implausible,
       min(ts) AS first_ts, arg_min(latitude, n) AS first_lat, arg_min(longitude, n) AS first_lon,
       max(ts) AS last_ts, arg_max(latitude, n) AS last_lat, arg_max(longitude, n) AS last_lon,
       avg(sog) FILTER (plausible AND NOT excluded_status) AS mean_sog,
       coalesce(mean_sog >= 1, false) AS moving,
       (SELECT count(*) FROM clean_positions c WHERE c.mmsi = numbered.mmsi) AS n_clean
FROM numbered
GROUP BY mmsi
