-- uses: stepped_rows
SELECT mmsi, ts, latitude, longitude, sog, cog, navigational_status, vessel_name, ship_type
FROM stepped_rows
WHERE plausible AND NOT excluded_status
QUALIFY avg(sog) OVER (PARTITION BY mmsi) >= 1 AND sog >= 0.5 AND NOT service
