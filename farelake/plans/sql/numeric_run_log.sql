SELECT run_date, run_id, shard, error_types, stopped, regexp_replace(run_id, '-shard[0-9]+$', '') AS run_base,
       trim(start_delay_min, ' ') <> '' AS has_delay,
       coalesce(try_cast(trunc(try_cast(split_part(shard, '/', 1) AS DOUBLE)) AS BIGINT), 0) AS shard_index,
       coalesce(try_cast(trunc(try_cast(
           COLUMNS('^(searches|succeeded|failed|skipped|bot_blocked|partial|rows|seconds|start_delay_min)$')
           AS DOUBLE)) AS BIGINT), 0) AS "\1"
FROM run_log
