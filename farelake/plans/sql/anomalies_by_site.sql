WITH daily AS (
    SELECT site, anomaly, snapshot_date, count(*) AS fares
    FROM (UNPIVOT {{anomaly_flags}} ON COLUMNS(* EXCLUDE (site, snapshot_date)) INTO NAME anomaly VALUE met)
    WHERE met
    GROUP BY ALL
)
SELECT site, anomaly, sum(fares)::BIGINT AS row_count, count(*) AS days_seen, min(snapshot_date) AS first_seen,
       max(snapshot_date) AS last_seen, first(snapshot_date ORDER BY fares DESC, snapshot_date) AS worst_day
FROM daily
GROUP BY site, anomaly
