WITH RECURSIVE finished AS (
    SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY started_at, run_base) AS step,
           coalesce(trim(stopped, ' '), '') = '' AS clean,
           coalesce(stopped IN ('captcha', 'breaker', 'upstream-breaker'), false) AS refused,
           (SELECT greatest(max(level_no), 0) FROM tiers) AS top
    FROM runs
    WHERE finished_at IS NOT NULL
), replay AS (
    SELECT DISTINCT connection_id, 0::BIGINT AS step, 0 AS level_used, 0 AS level_after, 0 AS clean_days,
                    NULL::DATE AS last_clean
    FROM finished
    UNION ALL
    SELECT connection_id, step, used, if(refused, greatest(used - 1, 0), used),
           if(refused, 0, banked + (clean AND run_date IS DISTINCT FROM last_clean)::INT),
           if(clean, run_date, last_clean)
    FROM (SELECT finished.*, last_clean, clean_days >= 7 AND level_after < top AS climbs,
                 level_after + climbs::INT AS used, if(climbs, 0, clean_days) AS banked
          FROM replay
          JOIN finished ON finished.connection_id = replay.connection_id AND finished.step = replay.step + 1)
)
SELECT run_base, connection_id, run_date, level_used, level_after, clean_days
FROM finished
JOIN replay USING (connection_id, step)
