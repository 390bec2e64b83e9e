WITH route_days AS (
    SELECT snapshot_date, site, origin, destination, depart_date, return_date,
           min(price) AS cheapest, min(price_prediction) AS called
    FROM fares
    GROUP BY ALL
), moves AS (
    SELECT site, earlier.called, later.cheapest - earlier.cheapest AS moved
    FROM route_days AS earlier
    JOIN route_days AS later USING (site, origin, destination, depart_date, return_date)
    WHERE later.snapshot_date = earlier.snapshot_date + 7
), scores AS (
    SELECT site, called, count(*) AS calls, count(*) FILTER (moved > 0) AS rose,
           count(*) FILTER (moved < 0) AS fell, count(*) FILTER (moved = 0) AS unchanged,
           median(moved) AS median_move
    FROM moves
    WHERE called IS NOT NULL AND moved IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN called IN ('BUY', 'low') THEN rose WHEN called IN ('WAIT', 'high') THEN fell END / calls
              AS hit_rate
FROM scores
