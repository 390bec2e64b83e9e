WITH search_days AS (SELECT DATE '2025-11-10' AS search_date), dealt AS (
    SELECT *, ceil(count(*) OVER () / 70)::INT AS shard_count,
           row_number() OVER (ORDER BY site, origin, destination, depart_date, return_date, route_id) - 1 AS card
    FROM {{scheduled_searches}}
)
SELECT (card % shard_count)::INT AS shard_index,
       row_number() OVER (PARTITION BY card % shard_count
                          ORDER BY depart_date, return_date, origin, destination, route_id)::INT AS run_order,
       shard_count, route_id, site, origin, destination, depart_date, return_date, nonstop_only
FROM dealt
