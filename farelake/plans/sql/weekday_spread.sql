WITH search_days AS {{coming_year}}, checked AS (
    SELECT origin, destination, count(*) AS checks, count(DISTINCT isodow(search_date)) AS weekdays
    FROM {{scheduled_searches}}
    GROUP BY origin, destination, depart_date, return_date
)
SELECT origin, destination, count(*) AS trips, count(*) FILTER (checks >= 7) AS checked_often,
       count(*) FILTER (weekdays = 7) AS all_weekdays, all_weekdays / nullif(checked_often, 0) AS coverage,
       count(*) FILTER (checks >= 3 AND weekdays = 1) AS stuck_trips
FROM checked
GROUP BY GROUPING SETS ((origin, destination), ())
