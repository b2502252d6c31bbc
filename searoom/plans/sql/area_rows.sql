-- The valid reports in the search area, with all columns of valid_rows.
-- uses: valid_rows
SELECT *, 3440.065 * central_angle(55.225, 14.245, latitude, longitude) AS dist_from_center_nm
FROM valid_rows
WHERE latitude BETWEEN 50 AND 70 AND longitude BETWEEN 5 AND 35 AND dist_from_center_nm <= 50
