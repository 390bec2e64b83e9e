SELECT snapshot_date, site, origin, destination, depart_date, return_date, snapshot_datetime AS newest,
       count(*) AS row_count, min(price) AS cheapest
FROM {{newest_fares}}
GROUP BY ALL
