WITH totals AS (
    SELECT snapshot_date, site, origin, destination, depart_date, return_date, incoming,
           count(*) AS row_count, min(price) AS cheapest, max(snapshot_datetime) AS newest
    FROM (SELECT *, false AS incoming FROM fares UNION ALL BY NAME SELECT *, true AS incoming FROM local_fares)
    GROUP BY ALL
)
SELECT * EXCLUDE (cheapest, newest), (sum(row_count) OVER route_day - row_count)::BIGINT AS rows_replaced,
       cheapest, newest
FROM totals
WINDOW route_day AS (PARTITION BY snapshot_date, site, origin, destination, depart_date, return_date)
QUALIFY incoming = max(incoming) OVER route_day
