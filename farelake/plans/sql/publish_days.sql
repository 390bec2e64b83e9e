SELECT part || '/snapshot_date=' || snapshot_date AS folder, snapshot_date, count(*) AS row_count,
       count(DISTINCT (site, origin, destination, depart_date, return_date)) AS searches,
       min(clock) AS first_at, max(clock) AS last_at
FROM (SELECT *, 'snapshots' AS part, snapshot_datetime AS clock FROM fares
      UNION ALL BY NAME
      SELECT *, 'diagnostics' AS part, started_at AS clock FROM {{distinct_records}})
GROUP BY ALL
