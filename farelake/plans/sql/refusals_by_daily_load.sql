WITH connection_days AS (
    SELECT sum(log.searches) AS searches,
           count(*) FILTER (runs.stopped IN ('captcha', 'breaker', 'upstream-breaker')) > 0 AS refused
    FROM runs
    JOIN {{numeric_run_log}} AS log ON log.run_base = runs.run_base AND log.run_date = runs.run_date::VARCHAR
    GROUP BY runs.connection_id, runs.run_date
)
SELECT (floor(searches / 100) * 100)::BIGINT AS daily_searches, count(*) AS days,
       count(*) FILTER (refused) AS days_refused, avg(refused::INT) AS refusal_rate
FROM connection_days
GROUP BY daily_searches
