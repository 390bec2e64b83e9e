WITH search_days AS (SELECT DISTINCT snapshot_date AS search_date FROM fares)
FROM (SELECT DISTINCT search_date AS snapshot_date, site, origin, destination, depart_date, return_date,
                      true AS was_due
      FROM {{scheduled_searches}})
NATURAL FULL JOIN (SELECT DISTINCT snapshot_date, site, origin, destination, depart_date, return_date,
                                   true AS was_found
                   FROM fares)
