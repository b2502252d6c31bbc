-- uses: encounter_candidates
WITH closest AS (
    SELECT mmsi_1, mmsi_2, vessel_1, vessel_2, time_1 AS event_ts, dist_m,
           count(*) OVER (PARTITION BY mmsi_1, mmsi_2) AS n_candidates
    FROM encounter_candidates
    QUALIFY 1 = row_number() OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY dist_m, time_1, time_2)
)
SELECT row_number() OVER (ORDER BY dist_m, mmsi_1, mmsi_2)::INT AS rank_no, *
FROM closest
QUALIFY rank_no <= 10
