SELECT snapshot_date, origin, destination, depart_date, return_date,
       outbound_depart, return_depart, outbound_airline,
       count(*) AS listings, count(DISTINCT nullif(booking_provider, '')) AS sellers,
       min(price) AS cheapest, max(price) AS dearest,
       min(nullif(booking_provider, '')) FILTER (price = low) AS best_seller
FROM (SELECT *, min(price) OVER (PARTITION BY snapshot_date, origin, destination, depart_date, return_date,
                                              outbound_depart, return_depart, outbound_airline) AS low
      FROM fares)
GROUP BY ALL
