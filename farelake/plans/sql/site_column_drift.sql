WITH periods AS (
    SELECT (SELECT max(snapshot_date) FROM fares) - snapshot_date AS age, site,
           COLUMNS(* EXCLUDE (snapshot_date, snapshot_datetime, site, origin, destination, depart_date, return_date))
               IS NOT NULL
    FROM fares
    WHERE age <= 7
), cells AS (
    UNPIVOT periods ON COLUMNS(* EXCLUDE (age, site)) INTO NAME column_name VALUE filled
)
SELECT site, column_name, count(*) FILTER (age = 0) AS row_count, avg(filled::INT) FILTER (age = 0) AS fill_rate,
       avg(filled::INT) FILTER (age > 0) AS base_fill_rate, coalesce(fill_rate < base_fill_rate / 2, false) AS drifted
FROM cells
GROUP BY site, column_name
HAVING row_count > 0
