-- uses: track_points
SELECT incident_id, mmsi, ts, date_sub('second', event_ts, ts)::INT AS offset_s,
       latitude, longitude, sog, cog
FROM (SELECT DISTINCT incident_id, event_ts, unnest([mmsi_a, mmsi_b]) AS mmsi FROM incident_reports)
JOIN track_points USING (mmsi)
WHERE abs(epoch(ts - event_ts)) <= 600
