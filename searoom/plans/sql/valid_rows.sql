-- The valid reports with all their raw columns, and the verdicts of the rules on single rows.
-- uses: parsed_reports
SELECT *,
       file_date - ts::DATE IN (0, 1) AS timely,
       navigational_status IN (
           'At anchor', 'Moored', 'Aground', 'Not under command', 'Restricted manoeuverability',
           'Constrained by her draught', 'Engaged in fishing') AS excluded_status,
       regexp_matches(upper(concat(vessel_name, ' ', ship_type)),
                      'SAR|RESCUE|PILOT|TUG|POLICE|KBV|NAVY|GUARD') AS service
FROM parsed_reports
WHERE ts >= '2021-12-01' AND ts < '2022-01-01'
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND sog IS NOT NULL
  AND mmsi BETWEEN 200000000 AND 799999999
  AND type_of_mobile IN ('Class A', 'Class B')
