-- uses: stepped_rows
SELECT mmsi, ts, latitude, longitude, sog, cog, navigational_status, vessel_name, ship_type,
       prev_ts, step_nm, implied_speed_kn, plausible
FROM stepped_rows
