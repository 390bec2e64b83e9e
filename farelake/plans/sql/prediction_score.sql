WITH pools AS (
    SELECT snapshot_date, depart_date, return_date, min(price) AS cheapest,
           first(price_prediction ORDER BY price, price_prediction) AS called
    FROM fares
    WHERE price_prediction IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.called, count(*) AS calls, avg(later.cheapest - earlier.cheapest) AS avg_move_after
FROM pools AS earlier
JOIN pools AS later USING (depart_date, return_date)
WHERE later.snapshot_date = earlier.snapshot_date + 7
GROUP BY ALL
