-- uses: judged_csv_lines
SELECT mmsi, ts, latitude, longitude, sog, if(isfinite(cog), cog, NULL) AS cog,
       navigational_status, vessel_name, ship_type,
       3440.065 * central_angle(55.225, 14.245, latitude, longitude) AS dist_from_center_nm
FROM judged_csv_lines
WHERE verdict = 'accepted'
  AND latitude BETWEEN 50 AND 70 AND longitude BETWEEN 5 AND 35 AND dist_from_center_nm <= 50
