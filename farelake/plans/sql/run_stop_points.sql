WITH calls AS (
    SELECT *, CASE WHEN error_type = 'CaptchaError' THEN 'captcha'
                   WHEN seq IN (SELECT trip_seq FROM {{failure_streaks}}) THEN 'breaker'
                   WHEN epoch(started_at - min(started_at) OVER (PARTITION BY snapshot_date, run_id, shard))
                        + seconds >= 72000 THEN 'deadline'
              END AS called_for
    FROM {{distinct_records}}
), stops AS (
    SELECT snapshot_date, run_id, shard, min(seq) AS stop_seq, arg_min(called_for, seq) AS reason
    FROM calls
    WHERE called_for IS NOT NULL
    GROUP BY ALL
)
SELECT stops.*, count(*) FILTER (seq > stop_seq) AS records_after,
       count(*) FILTER (seq > stop_seq AND outcome <> 'skipped') AS attempted_after
FROM stops
JOIN calls USING (snapshot_date, run_id, shard)
GROUP BY ALL
