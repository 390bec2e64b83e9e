SELECT snapshot_date, count(first_page_seconds) AS timed,
       quantile_cont(first_page_seconds, 0.5) AS median_seconds,
       quantile_cont(first_page_seconds, 0.95) AS p95_seconds
FROM {{distinct_records}}
GROUP BY ALL
