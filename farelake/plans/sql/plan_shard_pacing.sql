WITH work AS (
    SELECT shard_index, count(*) AS searches, sum(coalesce(costs.seconds, if(nonstop_only, 30, 71))) AS work_seconds
    FROM {{plan_day_shards}}
    LEFT JOIN {{route_search_costs}} AS costs USING (origin, destination, nonstop_only)
    GROUP BY shard_index
), paced AS (
    SELECT *, 14 * 3600 * searches / sum(searches) OVER () AS fair_share, least(fair_share, 5 * 3600) AS share,
           greatest(12.5, least(600, (share - work_seconds) / searches)) AS pause_seconds,
           work_seconds + searches * pause_seconds AS duration
    FROM work
)
SELECT shard_index, searches, work_seconds, pause_seconds,
       sum(duration) OVER (ORDER BY shard_index) - duration AS starts_at,
       sum(duration) OVER (ORDER BY shard_index) AS ends_at,
       CASE WHEN (share - work_seconds) / searches < 12.5 THEN 'shortest_pause'
            WHEN (share - work_seconds) / searches > 600 THEN 'longest_pause'
            WHEN fair_share > share THEN 'shard_hours' END AS limited_by,
       ends_at > 20 * 3600 AS past_deadline
FROM paced
