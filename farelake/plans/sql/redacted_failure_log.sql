-- Without look-arounds, a match uses up the character after it, so routes are masked in two passes.
WITH failures AS (
    SELECT *, coalesce(nullif(trim(error_type, ' '), ''), 'error') AS kind,
           regexp_replace(coalesce(error_message, ''), 'https?://[^\s\p{Z}]+', '<url>', 'g') AS without_urls,
           '(^|[^\p{L}\p{N}_])[A-Z]{3}-[A-Z]{3}($|[^\p{L}\p{N}_])' AS route
    FROM {{distinct_records}}
    WHERE outcome = 'failed'
)
SELECT seq, snapshot_date,
       'route-' || sha256(concat_ws('|', 'demo-salt', site, origin, destination, depart_date, return_date,
                                    if(nonstop_only, 'True', 'False')))[:12] AS route_label,
       CASE WHEN kind IN ('SearchTimeoutError', 'PaginationError')
            THEN kind || ': ' || regexp_replace(regexp_replace(without_urls, route, '\1<route>\2', 'g'),
                                                route, '\1<route>\2', 'g')
            ELSE kind END AS "error"
FROM failures
