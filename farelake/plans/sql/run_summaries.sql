SELECT snapshot_date, run_id, shard, count(*) AS searches,
       count(*) FILTER (outcome IN ('ok', 'partial')) AS succeeded, count(*) FILTER (outcome = 'partial') AS partial,
       count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'failed' AND error_type IN ('BotBlockedError', 'CaptchaError')) AS bot_blocked,
       coalesce(sum(rows_kept), 0)::BIGINT AS rows_kept, sum(in_page_clicks)::BIGINT AS in_page_clicks,
       sum(seconds) AS seconds,
       coalesce(string_agg(DISTINCT error_type, ' ' ORDER BY error_type) FILTER (outcome = 'failed'), '')
           AS error_types
FROM {{distinct_records}}
GROUP BY ALL
