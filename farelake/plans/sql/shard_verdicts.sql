WITH judged AS (
    SELECT *, CASE WHEN error_types = 'NotRun' THEN 'not_run' WHEN trim(stopped, ' ') <> '' THEN 'stopped'
                   WHEN bot_blocked > 0 THEN 'blocked' WHEN failed > 3 THEN 'too_many_failures'
                   ELSE 'ok' END AS verdict
    FROM {{numeric_run_log}}
)
SELECT run_date, run_id, shard, verdict,
       EXISTS (FROM judged AS other
               WHERE other.run_date = judged.run_date AND other.run_base = judged.run_base
                 AND other.shard_index < judged.shard_index
                 AND other.stopped IN ('captcha', 'breaker', 'upstream-breaker')) AS upstream_tripped,
       bool_and(verdict = 'ok') OVER (PARTITION BY run_date, run_base) AS run_ok
FROM judged
