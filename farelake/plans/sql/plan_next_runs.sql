WITH clock AS (SELECT max(finished_at) AS now FROM runs HAVING now IS NOT NULL),
search_days AS (SELECT now::DATE AS search_date FROM clock),
due AS {{searches_by_level}}, usual AS (
    SELECT connection_id, scheduled_at - scheduled_at::DATE::TIMESTAMP AS time_of_day
    FROM runs
    JOIN {{run_deadlines}} USING (run_base)
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY started_at DESC, run_base DESC) = 1
), starts AS (
    SELECT connection_id, may_start, cooldown_until, now,
           level_no + (may_start AND clean_days >= 7
                       AND level_no < (SELECT coalesce(max(level_no), 0) FROM tiers))::INT AS next_level,
           (now - time_of_day)::DATE + time_of_day AS scheduled_at,
           CASE WHEN may_start THEN least(now + INTERVAL 20 HOUR, scheduled_at + INTERVAL 1410 MINUTE) END AS deadline
    FROM {{load_status}}
    JOIN usual USING (connection_id), clock
), named AS (
    SELECT *, (SELECT min(level_name) FROM tiers WHERE level_no = next_level) AS next_name FROM starts
)
SELECT connection_id, may_start, cooldown_until, next_level AS level_no, next_name AS level_name,
       now::DATE AS search_date, timezone('America/New_York', timezone('UTC', now))::DATE AS snapshot_date,
       count(route_id) AS searches, if(may_start, greatest(ceil(count(route_id) / 70), 1), 0)::INT AS shard_count,
       deadline, CASE WHEN may_start THEN least(now + INTERVAL 14 HOUR, deadline - INTERVAL 1 HOUR) END AS pace_until,
       now + to_seconds(240 * count(*) FILTER (site IN ('polled', 'oneway', 'entity', 'combo'))) > deadline AS overrun
FROM named
LEFT JOIN due ON due.level_no = CASE WHEN may_start THEN if(next_name IS NULL, -1, next_level) END
GROUP BY connection_id, may_start, cooldown_until, next_level, next_name, now, deadline
