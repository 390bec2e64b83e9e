WITH shards AS (
    SELECT shard_index, shard_index || '/' || shard_count AS shard, count(*) AS searches,
           count(DISTINCT (origin, destination)) AS routes, count(*) FILTER (NOT nonstop_only) AS connecting
    FROM {{plan_day_shards}}
    GROUP BY ALL
)
SELECT *, (sum(searches) OVER (ORDER BY shard_index DESC) - searches)::BIGINT AS searches_after FROM shards
UNION ALL
SELECT 0, '0/1', 0, 0, 0, 0 WHERE NOT EXISTS (FROM shards)
