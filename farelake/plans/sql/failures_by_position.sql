WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, run_id, shard ORDER BY seq) - 1 AS earlier
    FROM {{distinct_records}}
    WHERE outcome <> 'skipped' AND site IN ('polled', 'oneway', 'entity', 'combo')
)
SELECT earlier // 10 * 10 AS searches_before, count(*) AS searches,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'failed' AND error_type IN ('BotBlockedError', 'CaptchaError')) AS bot_blocked,
       failed / searches AS failure_rate
FROM placed
GROUP BY searches_before
