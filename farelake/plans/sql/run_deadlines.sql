WITH fields AS (
    SELECT *, regexp_extract_all(cron, '\S+') AS field FROM runs
), clocks AS (
    SELECT *, CASE WHEN field[1] || field[2] SIMILAR TO '[0-9]+'
                        AND try_cast(field[1] AS INT) <= 59 AND try_cast(field[2] AS INT) <= 23
                   THEN to_minutes(field[2]::INT * 60 + field[1]::INT) END AS time_of_day
    FROM fields
)
SELECT run_base, (started_at - time_of_day)::DATE + time_of_day AS scheduled_at,
       floor(epoch(started_at - scheduled_at) / 60)::INT AS start_delay_min,
       least(started_at + INTERVAL 20 HOUR, scheduled_at + INTERVAL 1410 MINUTE) AS deadline,
       least(started_at + INTERVAL 14 HOUR, deadline - INTERVAL 1 HOUR) AS pace_until
FROM clocks
