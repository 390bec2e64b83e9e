WITH sold AS (
    SELECT origin, destination, outbound_airline, site,
           count(DISTINCT (snapshot_date, depart_date, return_date)) AS trip_days,
           min(price) FILTER (currency = 'USD') AS cheapest
    FROM fares
    GROUP BY ALL
)
SELECT origin, destination, outbound_airline, site, coalesce(trip_days, 0) AS trip_days, cheapest,
       min(cheapest) OVER (PARTITION BY origin, destination, outbound_airline) AS market_cheapest
FROM (SELECT DISTINCT origin, destination, outbound_airline FROM fares WHERE outbound_airline IS NOT NULL)
JOIN (SELECT DISTINCT origin, destination, site FROM fares) USING (origin, destination)
LEFT JOIN sold USING (origin, destination, outbound_airline, site)
