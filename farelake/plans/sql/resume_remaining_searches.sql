WITH search_days AS (SELECT max(snapshot_date) AS search_date FROM fares)
SELECT row_number() OVER (ORDER BY depart_date, return_date, origin, destination, route_id) AS run_order,
       search_date AS snapshot_date, route_id, site, origin, destination, depart_date, return_date, nonstop_only
FROM {{scheduled_searches}}
ANTI JOIN {{latest_fares}} USING (site, origin, destination, depart_date, return_date)
