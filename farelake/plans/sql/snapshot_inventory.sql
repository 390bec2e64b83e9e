SELECT snapshot_date, count(*) AS row_count,
       count(DISTINCT (site, origin, destination, depart_date, return_date)) AS searches,
       count(DISTINCT (origin, destination)) AS routes, count(DISTINCT depart_date) AS departures,
       min(depart_date) AS first_departure, max(depart_date) AS last_departure,
       (max(depart_date) - snapshot_date)::INT AS horizon_days
FROM fares
GROUP BY snapshot_date
