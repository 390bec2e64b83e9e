SELECT snapshot_date, origin, destination, depart_date, return_date, min(price) AS cheapest
FROM fares
GROUP BY ALL
