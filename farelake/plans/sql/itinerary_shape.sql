SELECT count(*) AS row_count,
       count(DISTINCT (snapshot_date, origin, destination, depart_date, return_date,
                       outbound_depart, return_depart, outbound_airline)) AS itineraries,
       row_count / nullif(itineraries, 0) AS rows_per_itinerary,
       count(*) FILTER (outbound_stops = 0 AND return_stops = 0) AS nonstop_rows,
       nonstop_rows / nullif(row_count, 0) AS nonstop_share
FROM fares
