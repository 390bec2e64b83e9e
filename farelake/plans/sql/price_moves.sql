SELECT origin, destination, depart_date, return_date, snapshot_date, cheapest,
       lag(snapshot_date) OVER trip AS previous_date,
       cheapest - lag(cheapest) OVER trip AS change
FROM {{cheapest_daily}}
WINDOW trip AS (PARTITION BY origin, destination, depart_date, return_date ORDER BY snapshot_date)
