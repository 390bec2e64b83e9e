SELECT snapshot_date, count(*) AS row_count, min(price) AS cheapest, count(outbound_from) AS with_airport,
       count(booking_url) AS with_booking_url, count(cabin_class) AS with_cabin
FROM (FROM local_fares UNION ALL BY NAME FROM fares)
GROUP BY ALL
