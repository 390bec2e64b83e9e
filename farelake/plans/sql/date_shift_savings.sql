WITH search_days AS (
    SELECT DISTINCT snapshot_date AS search_date FROM fares
), priced AS (
    SELECT due.*, price, (depart_date - base_date)::INT AS depart_shift,
           (return_date - base_date - (SELECT nights FROM routes WHERE route_id = due.route_id))::INT AS return_shift
    FROM (SELECT *, search_date AS snapshot_date FROM {{scheduled_searches}}) AS due
    JOIN {{dollar_prices}} USING (snapshot_date, site, origin, destination, depart_date, return_date)
), unshifted AS (
    SELECT DISTINCT snapshot_date, route_id, base_date, price AS base_price
    FROM priced
    WHERE depart_shift = 0 AND return_shift = 0
)
SELECT origin, destination, depart_shift, return_shift, count(*) AS comparisons,
       count(*) FILTER (price < base_price) AS cheaper, avg(base_price - price) AS avg_saving,
       max(base_price - price) AS best_saving
FROM priced
JOIN unshifted USING (snapshot_date, route_id, base_date)
WHERE depart_shift <> 0 OR return_shift <> 0
GROUP BY ALL
