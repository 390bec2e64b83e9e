WITH checks AS (
    SELECT 'rows' AS check_name, count(*) AS value, count(*) > 0 AS ok FROM fares
    UNION ALL
    SELECT 'coverage', count(*), count(*) = 0 FROM {{schedule_coverage}} WHERE audited AND serious
    UNION ALL
    SELECT 'completeness', count(*), count(*) = 0
    FROM {{column_completeness}} WHERE verdict IN ('over_threshold', 'empty')
    UNION ALL
    SELECT 'nonstop', count(*), count(*) > 0 FROM fares WHERE outbound_stops = 0 AND return_stops = 0
    UNION ALL
    SELECT 'anomaly:' || anomaly, row_count, true FROM {{anomaly_counts}}
)
FROM checks
UNION ALL
SELECT 'verdict', count(*) FILTER (NOT ok), bool_and(ok) FROM checks
