-- uses: area_rows
SELECT mmsi, ts, latitude, longitude, sog, cog, navigational_status, vessel_name, ship_type,
       dist_from_center_nm
FROM area_rows
