SELECT snapshot_date, site, origin, destination, depart_date, return_date,
       count(DISTINCT snapshot_datetime) AS runs, max(snapshot_datetime) AS newest,
       count(*) FILTER (age = 1) AS rows_kept, count(*) FILTER (age > 1) AS rows_superseded,
       min(price) FILTER (age = 1) AS cheapest_kept, min(price) FILTER (age > 1) AS cheapest_superseded
FROM (SELECT *, rank() OVER (PARTITION BY snapshot_date, site, origin, destination, depart_date, return_date
                             ORDER BY snapshot_datetime DESC) AS age
      FROM fares)
GROUP BY ALL
