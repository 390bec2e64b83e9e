SELECT origin, destination, depart_date, return_date,
       min(CASE WHEN outbound_stops = 0 AND return_stops = 0 THEN price END) AS cheapest_nonstop,
       min(CASE WHEN outbound_duration_min <= 1080 AND return_duration_min <= 1080 THEN price END)
           AS cheapest_under_18h,
       min(price) AS cheapest_any
FROM {{latest_fares}}
WHERE cabin_class = 'Economy'
GROUP BY GROUPING SETS ((origin, destination, depart_date, return_date), (depart_date, return_date))
