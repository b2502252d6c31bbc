-- uses: bucketed_positions
SELECT grid_lat, grid_lon, period, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT (mmsi, time_bucket)) AS vessel_minutes, avg(sog) AS mean_sog
FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), 'all']) AS period FROM bucketed_positions)
GROUP BY ALL
