WITH ramp AS (
    SELECT levels.*
    FROM {{ramp_levels}} AS levels
    JOIN runs USING (run_base)
    QUALIFY row_number() OVER (PARTITION BY levels.connection_id ORDER BY started_at DESC, run_base DESC) = 1
), standing AS (
    SELECT connection_id, coalesce(level_after, 0) AS level_no,
           (SELECT min(level_name) FROM tiers WHERE tiers.level_no = coalesce(level_after, 0)) AS level_name,
           coalesce(clean_days, 0) AS clean_days, refusal, refused_at,
           CASE WHEN (SELECT max(finished_at) FROM runs) < cooldown_until THEN cooldown_until END AS cooldown_until
    FROM {{stream_cooldown}}
    LEFT JOIN ramp USING (connection_id)
)
SELECT *, cooldown_until IS NULL AS may_start FROM standing
