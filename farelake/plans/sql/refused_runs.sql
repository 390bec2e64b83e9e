SELECT connection_id, run_base AS refused_run, stopped AS refusal, finished_at AS refused_at,
       finished_at + INTERVAL 36 HOUR AS cooldown_until
FROM runs
WHERE finished_at IS NOT NULL AND stopped IN ('captcha', 'breaker', 'upstream-breaker')
