-- uses: valid_reports
SELECT mmsi, ts, latitude, longitude, sog, cog
FROM valid_reports
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY 1 = row_number() OVER (
    PARTITION BY mmsi ORDER BY ts DESC, latitude DESC, longitude DESC, sog DESC, cog DESC NULLS LAST)
