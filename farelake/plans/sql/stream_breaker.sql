SELECT snapshot_date, run_id, shard, count(seq) AS judged,
       coalesce(arg_max(in_row, seq), 0) AS failures_in_row, coalesce(max(in_row), 0) AS longest_streak,
       min(seq) FILTER (error_type = 'CaptchaError' OR in_row = 5) AS opened_seq,
       arg_min(if(error_type = 'CaptchaError', 'captcha', 'breaker'), seq)
           FILTER (error_type = 'CaptchaError' OR in_row = 5) AS reason
FROM (SELECT DISTINCT snapshot_date, run_id, shard FROM search_records)
LEFT JOIN {{judged_records}} USING (snapshot_date, run_id, shard)
GROUP BY ALL
