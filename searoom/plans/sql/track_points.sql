-- uses: valid_reports
WITH usable AS (
    SELECT * REPLACE (if(cog >= 0 AND cog < 360, cog, NULL) AS cog)
    FROM valid_reports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND sog BETWEEN 0 AND 102.2
)
SELECT *,
       count(*) OVER (PARTITION BY mmsi, ts) AS n_reports,
       count(DISTINCT (latitude, longitude)) OVER (PARTITION BY mmsi, ts) AS n_positions
FROM usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY mmsi, ts
    ORDER BY latitude, longitude, sog, cog NULLS FIRST,
             navigational_status NULLS FIRST, vessel_name NULLS FIRST, ship_type NULLS FIRST)
