-- uses: area_positions
WITH tried AS (
    SELECT mmsi, vessel_name, upper(concat(vessel_name, ' ', ship_type)) AS words, count(*) AS n,
           unnest(['SAR', 'RESCUE', 'PILOT', 'TUG', 'POLICE', 'KBV', 'NAVY', 'GUARD']) AS keyword
    FROM area_positions
    GROUP BY mmsi, vessel_name, ship_type
)
SELECT mmsi, keyword, sum(n)::BIGINT AS n_hits,
       sum(if(keyword IN regexp_extract_all(words, '\pL+'), n, 0))::BIGINT AS n_whole_word,
       n_whole_word = 0 AS inside_word_only,
       min(vessel_name) AS example_name
FROM tried
WHERE contains(words, keyword)
GROUP BY mmsi, keyword
