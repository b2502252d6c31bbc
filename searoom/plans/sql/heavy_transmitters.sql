SELECT mmsi, count(*) AS est_reports, count(*) / n_total AS est_share, n_total
FROM (SELECT mmsi, count(*) OVER () AS n_total FROM ais_reports WHERE mmsi IS NOT NULL)
GROUP BY mmsi, n_total
HAVING count(*) * 500 >= n_total
