SELECT run_date, count(*) AS shards, sum(succeeded + failed)::BIGINT AS attempted,
       sum(succeeded)::BIGINT AS succeeded, sum(rows)::BIGINT AS row_count, sum(seconds)::BIGINT AS seconds,
       sum(succeeded) / nullif(attempted, 0) AS success_rate,
       row_count / nullif(sum(succeeded), 0) AS rows_per_search,
       sum(seconds) / nullif(attempted, 0) AS seconds_per_search
FROM {{numeric_run_log}}
GROUP BY run_date
