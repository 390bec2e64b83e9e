WITH search_days AS (SELECT DATE '2025-11-10' + range::INT AS search_date FROM range(182)),
due AS {{searches_by_level}}, daily AS (
    SELECT level_no, level_name, search_date, count(route_id) AS that_day
    FROM (FROM search_days, (SELECT DISTINCT level_no, level_name FROM tiers WHERE level_no >= 0))
    LEFT JOIN due USING (level_no, level_name, search_date)
    GROUP BY ALL
), stuck AS (
    SELECT level_no
    FROM due
    GROUP BY level_no, origin, destination, depart_date, return_date
    HAVING count(*) >= 3 AND count(DISTINCT isodow(search_date)) = 1
)
SELECT level_no, level_name, sum(that_day)::BIGINT AS searches, sum(that_day) / 182 AS avg_searches,
       first(search_date ORDER BY that_day DESC, search_date) AS worst_day, max(that_day) AS worst_searches,
       (SELECT count(*) FROM stuck WHERE stuck.level_no = daily.level_no) AS stuck_trips
FROM daily
GROUP BY level_no, level_name
