WITH search_days AS {{coming_year}}, due AS {{scheduled_searches}}, worst AS (
    FROM due
    WHERE search_date = (SELECT search_date FROM due GROUP BY ALL ORDER BY count(*) DESC, search_date LIMIT 1)
), labelled AS (
    SELECT 'route' AS dimension, origin || '-' || destination AS label, search_date FROM worst
    UNION ALL
    SELECT 'tier',
           coalesce((SELECT first('<= ' || max_days_out || 'd every ' || every_days || 'd'
                                  ORDER BY max_days_out, tiers.tier_id)
                     FROM tiers WHERE level_no = -1 AND max_days_out >= depart_date - search_date), 'outside'),
           search_date
    FROM worst
)
SELECT dimension, label, search_date AS worst_day, count(*) AS searches FROM labelled GROUP BY ALL
