-- uses: stepped_rows
WITH variants AS (
    SELECT *, unnest(['standard', 'with_fishing', 'with_service', 'with_both']) AS rule_set
    FROM stepped_rows
    WHERE plausible
), clean AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts
    FROM variants
    WHERE NOT excluded_status
       OR (navigational_status = 'Engaged in fishing' AND rule_set IN ('with_fishing', 'with_both'))
    QUALIFY avg(sog) OVER (PARTITION BY rule_set, mmsi) >= 1
        AND (NOT service OR rule_set IN ('with_service', 'with_both'))
), pairs AS (
    SELECT rule_set, a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.ts AS time_1, b.ts AS time_2,
           6371000 * central_angle(a.latitude, a.longitude, b.latitude, b.longitude) AS dist_m
    FROM clean a JOIN clean b USING (rule_set, minute_ts)
    WHERE a.mmsi < b.mmsi AND a.sog >= 5 AND b.sog >= 5 AND dist_m <= 500
      AND if(abs(a.cog - b.cog) > 180, 360 - abs(a.cog - b.cog), abs(a.cog - b.cog)) >= 20
), closest AS (
    FROM pairs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rule_set, mmsi_1, mmsi_2 ORDER BY dist_m, time_1, time_2)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rule_set ORDER BY dist_m, mmsi_1, mmsi_2) AS place
    FROM closest
)
SELECT r.rule_set, r.place::INT AS rank_no, mmsi_1, mmsi_2, r.time_1 AS event_ts, r.dist_m,
       standard.place AS standard_rank
FROM ranked r LEFT JOIN (FROM ranked WHERE rule_set = 'standard') standard USING (mmsi_1, mmsi_2)
WHERE r.place <= 10
