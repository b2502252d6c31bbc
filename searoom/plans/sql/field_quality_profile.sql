-- uses: parsed_reports
WITH fields AS (
    SELECT file_date, ['', 'Unknown', 'Unknown value', 'Undefined'] AS placeholders, unnest([
        {field_name: 'ts_text', missing: coalesce(ts_text, '') IN placeholders,
         invalid: ts IS NULL},
        {field_name: 'type_of_mobile', missing: coalesce(type_of_mobile, '') IN placeholders,
         invalid: false},
        {field_name: 'mmsi', missing: mmsi IS NULL,
         invalid: mmsi NOT BETWEEN 200000000 AND 799999999},
        {field_name: 'latitude', missing: isfinite(latitude) IS NOT TRUE,
         invalid: abs(latitude) > 90},
        {field_name: 'longitude', missing: isfinite(longitude) IS NOT TRUE,
         invalid: abs(longitude) > 180},
        {field_name: 'navigational_status', missing: coalesce(navigational_status, '') IN placeholders,
         invalid: false},
        {field_name: 'rot', missing: isfinite(rot) IS NOT TRUE, invalid: false},
        {field_name: 'sog', missing: isfinite(sog) IS NOT TRUE,
         invalid: sog NOT BETWEEN 0 AND 102.2},
        {field_name: 'cog', missing: isfinite(cog) IS NOT TRUE, invalid: cog < 0 OR cog >= 360},
        {field_name: 'heading', missing: isfinite(heading) IS NOT TRUE,
         invalid: heading < 0 OR heading >= 360},
        {field_name: 'imo', missing: coalesce(imo, '') IN placeholders, invalid: false},
        {field_name: 'callsign', missing: coalesce(callsign, '') IN placeholders, invalid: false},
        {field_name: 'vessel_name', missing: coalesce(vessel_name, '') IN placeholders,
         invalid: false},
        {field_name: 'ship_type', missing: coalesce(ship_type, '') IN placeholders,
         invalid: false}
    ], recursive := true)
    FROM parsed_reports
)
SELECT file_date, field_name, count(*) AS n_rows,
       count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (invalid AND NOT missing) AS n_invalid
FROM fields
GROUP BY ALL
