-- uses: closest_point_of_approach, encounter_episodes
WITH limits AS (
    SELECT unnest([100, 250, 500]) AS limit_m
), warnings AS (
    SELECT * FROM limits JOIN closest_point_of_approach ON cpa_m <= limit_m
), close_events AS (
    SELECT * FROM limits JOIN encounter_episodes ON min_dist_m <= limit_m
), announcements AS (
    SELECT limit_m, mmsi_1, mmsi_2, ts, closest_ts, epoch(closest_ts - ts) AS lead_s
    FROM warnings JOIN close_events USING (limit_m, mmsi_1, mmsi_2)
    WHERE lead_s BETWEEN 1 AND 600
), leads AS (
    SELECT limit_m, max(lead_s) AS lead_s FROM announcements GROUP BY limit_m, mmsi_1, mmsi_2, closest_ts
), unconfirmed AS (
    SELECT * FROM warnings ANTI JOIN announcements USING (limit_m, mmsi_1, mmsi_2, ts)
)
SELECT limit_m,
       (SELECT count(*) FROM warnings WHERE limit_m = l.limit_m) AS n_warnings,
       (SELECT count(*) FROM unconfirmed WHERE limit_m = l.limit_m) AS n_unconfirmed,
       (SELECT count(*) FROM close_events WHERE limit_m = l.limit_m) AS n_events,
       (SELECT count(*) FROM leads WHERE limit_m = l.limit_m) AS n_announced,
       (SELECT median(lead_s) FROM leads WHERE limit_m = l.limit_m) AS median_lead_s
FROM limits l
