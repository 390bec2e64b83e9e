WITH search_days AS {{coming_year}}, costed AS (
    SELECT search_date, count(*) AS due,
           sum(coalesce(requests, if(nonstop_only, 3, 6.2))) AS asked,
           sum(coalesce(seconds, if(nonstop_only, 30, 71)) + 12.5) AS spent
    FROM {{scheduled_searches}}
    LEFT JOIN {{route_search_costs}} USING (origin, destination, nonstop_only)
    GROUP BY ALL
)
SELECT search_date, coalesce(due, 0) AS searches, coalesce(asked, 0) AS requests, coalesce(spent, 0) AS seconds,
       greatest((50400 - spent) / due, 0) AS gap_seconds
FROM search_days
LEFT JOIN costed USING (search_date)
