WITH moves AS (
    SELECT abs(later.price / earlier.price - 1) AS move, later.snapshot_date - earlier.snapshot_date AS days,
           (SELECT tier_id FROM tiers
            WHERE level_no = -1 AND max_days_out >= later.depart_date - later.snapshot_date
            ORDER BY max_days_out, tier_id LIMIT 1) AS tier_id
    FROM {{dollar_prices}} AS later
    ASOF JOIN {{dollar_prices}} AS earlier
      ON later.site = earlier.site AND later.origin = earlier.origin AND later.destination = earlier.destination
     AND later.depart_date = earlier.depart_date AND later.return_date = earlier.return_date
     AND later.snapshot_date > earlier.snapshot_date
)
SELECT tier_id, max_days_out, every_days, count(*) AS looks, count(*) FILTER (move > 0) AS changed,
       avg(days) AS avg_days_between, avg(move) AS avg_move, sum(move) / sum(days) AS daily_move
FROM moves
JOIN tiers USING (tier_id)
GROUP BY ALL
