-- uses: area_rows, keyword_exclusion_audit, two_sided_glitches
WITH usable AS (
    SELECT mmsi, ts, latitude, longitude, sog, if(cog >= 0 AND cog < 360, cog, NULL) AS cog,
           nullif(navigational_status, 'Unknown') AS navigational_status,
           nullif(vessel_name, 'Unknown') AS vessel_name,
           nullif(ship_type, 'Unknown') AS ship_type
    FROM area_rows
    ANTI JOIN (FROM keyword_exclusion_audit WHERE n_whole_word > 0) USING (mmsi)
    ANTI JOIN (FROM two_sided_glitches WHERE glitch) USING (mmsi, ts, latitude, longitude)
    WHERE sog BETWEEN 0 AND 102.2 AND excluded_status IS NOT TRUE
), per_second AS (
    SELECT *
    FROM usable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mmsi, ts
        ORDER BY latitude, longitude, sog, cog NULLS FIRST,
                 navigational_status NULLS FIRST, vessel_name NULLS FIRST, ship_type NULLS FIRST)
)
SELECT * FROM per_second QUALIFY avg(sog) OVER (PARTITION BY mmsi) >= 1 AND sog >= 0.5
