SELECT count(*)::INT AS days, avg(searches) AS avg_searches,
       first(search_date ORDER BY searches DESC, search_date) AS worst_day, max(searches) AS worst_searches,
       (count(*) FILTER (searches > 400))::INT AS days_over_limit, max(searches) <= 400 AS within_limit,
       avg(requests) AS avg_requests, max(requests) AS max_requests,
       avg(seconds) / 3600 AS avg_hours, max(seconds) / 3600 AS max_hours, avg(gap_seconds) AS avg_gap_seconds,
       first(gap_seconds ORDER BY searches DESC, search_date) AS worst_gap_seconds, max(searches) / 15 AS cap_hours
FROM {{budget_daily_load}}
