-- uses: encounter_candidates
SELECT row_number() OVER (ORDER BY dist_m, mmsi_1, mmsi_2, time_1, time_2)::INT AS rank_no, *
FROM encounter_candidates
QUALIFY rank_no <= 10
