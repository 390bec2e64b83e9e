WITH search_days AS (SELECT DATE '2025-11-10' AS search_date)
SELECT row_number() OVER (ORDER BY count(*) DESC) AS position, count(*) AS searches
FROM {{searches_by_level}}
WHERE level_name = 'full' AND site IN ('relay1', 'relay2', 'rowset', 'flat')
GROUP BY origin, destination
