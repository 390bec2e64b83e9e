SELECT origin, destination, depart_date, return_date,
       min(snapshot_date) AS first_date, max(snapshot_date) AS latest_date,
       first(price ORDER BY snapshot_date DESC, price) AS latest_price, min(price) AS lowest_price,
       first(snapshot_date ORDER BY price, snapshot_date) AS lowest_date, latest_price = lowest_price AS at_low
FROM fares
WHERE price IS NOT NULL
GROUP BY origin, destination, depart_date, return_date
