SELECT min(seq) AS first_seq, snapshot_date, run_id, shard, min(seq) FILTER (in_row = 5) AS trip_seq,
       max(seq) AS last_seq, count(*) AS failures,
       count(*) FILTER (error_type IN ('BotBlockedError', 'CaptchaError')) AS bot_blocked
FROM {{judged_records}}
WHERE outcome = 'failed'
GROUP BY snapshot_date, run_id, shard, successes
HAVING count(*) >= 5
