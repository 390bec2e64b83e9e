SELECT run_date, run_base, count(*) AS shards, count(*) FILTER (error_types = 'NotRun') AS shards_not_run,
       sum(searches)::BIGINT AS searches, sum(succeeded)::BIGINT AS succeeded, sum(failed)::BIGINT AS failed,
       sum(skipped)::BIGINT AS skipped, sum(bot_blocked)::BIGINT AS bot_blocked, sum(partial)::BIGINT AS partial,
       sum("rows")::BIGINT AS row_count,
       string_agg(DISTINCT stopped, ',' ORDER BY stopped) FILTER (stopped <> '') AS stops,
       first(start_delay_min ORDER BY run_id, shard) FILTER (has_delay) AS start_delay_min
FROM {{numeric_run_log}}
GROUP BY run_date, run_base
