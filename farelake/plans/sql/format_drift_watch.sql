WITH daily AS (
    SELECT site, snapshot_date, count(*) AS searches,
           count(*) FILTER (error_type = 'SearchTimeoutError') AS timeouts,
           sum(ignored_polls + unreadable_polls)::BIGINT AS odd_polls
    FROM {{distinct_records}}
    WHERE outcome <> 'skipped'
    GROUP BY ALL
), based AS (
    SELECT today.*, sum(base.timeouts) / sum(base.searches) AS base_timeout_rate,
           sum(base.odd_polls) / sum(base.searches) AS base_odd_poll_rate
    FROM daily AS today
    LEFT JOIN daily AS base ON base.site = today.site AND today.snapshot_date - base.snapshot_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, coalesce(timeouts / searches > base_timeout_rate AND odd_polls / searches > base_odd_poll_rate, false)
              AS rising
FROM based
