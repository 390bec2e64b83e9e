SELECT origin, destination, error_type, count(DISTINCT seq) AS searches
FROM search_records
WHERE outcome <> 'ok'
GROUP BY ALL
