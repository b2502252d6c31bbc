"""Physical constants, unit conversions and value limits for position reports."""

# Spherical Earth model and nautical unit conversions.
EARTH_RADIUS_M = 6371000.0
EARTH_RADIUS_NM = 3440.065
METRES_PER_DEGREE = 111194.9
NM_PER_DEGREE = 60.0
METRES_PER_NM = 1852.0

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

METRES_PER_SECOND_PER_KNOT = METRES_PER_NM / HOUR_S

# The highest speed a transponder can report; 102.3 is the sentinel for "not available".
MAX_REPORTED_SOG = 102.2
