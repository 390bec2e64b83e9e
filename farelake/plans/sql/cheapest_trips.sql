SELECT origin, destination,
       row_number() OVER (PARTITION BY origin, destination ORDER BY min(price), depart_date, return_date)::INT
           AS trip_rank,
       depart_date, return_date, min(price) AS cheapest
FROM {{latest_fares}}
GROUP BY origin, destination, depart_date, return_date
QUALIFY trip_rank <= 10
