WITH records AS (
    SELECT *, regexp_replace(run_id, '-shard[0-9]+$', '') AS run_base,
           seq > min(seq) FILTER (error_type = 'SourceUnavailableError')
                 OVER (PARTITION BY snapshot_date, run_id, shard, site) AS excused,
           count(*) FILTER (outcome = 'failed') OVER (PARTITION BY snapshot_date, run_id, shard) AS shard_failures,
           seq IN (SELECT trip_seq FROM {{failure_streaks}}) AS trips
    FROM {{distinct_records}}
), ends AS (
    SELECT snapshot_date AS run_date, run_base, count(DISTINCT (run_id, shard))::INT AS shard_count,
           count(*) AS searches, count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'skipped' AND excused IS NOT TRUE) AS unreached,
           min(started_at) AS first_start, max(started_at + to_seconds(floor(seconds))) AS finished_at,
           CASE WHEN bool_or(error_type = 'CaptchaError') THEN 'captcha'
                WHEN unreached = 0 THEN NULL
                WHEN bool_or(trips) THEN 'breaker'
                WHEN finished_at >= first_start + INTERVAL 20 HOUR THEN 'deadline'
                ELSE 'interrupted' END AS stopped,
           bool_or(error_type = 'BotBlockedError') IS NOT TRUE AND max(shard_failures) <= 3 AS untroubled
    FROM records
    GROUP BY snapshot_date, run_base
)
SELECT run_date, run_base, shard_count, searches, failed, unreached, first_start AS started_at, finished_at, stopped,
       stopped IS NULL AND untroubled AS ok,
       CASE WHEN stopped IN ('captcha', 'breaker') THEN finished_at + INTERVAL 36 HOUR END AS cooldown_until
FROM ends
