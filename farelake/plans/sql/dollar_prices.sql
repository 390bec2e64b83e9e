SELECT snapshot_date, site, origin, destination, depart_date, return_date, min(price) AS price
FROM fares
WHERE currency = 'USD' AND price BETWEEN 20 AND 20000
GROUP BY ALL
