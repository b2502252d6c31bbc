-- uses: valid_rows
SELECT mmsi, ts, latitude, longitude, sog, cog, navigational_status, vessel_name, ship_type
FROM valid_rows
