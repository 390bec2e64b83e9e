WITH sides AS (
    SELECT *, 'origin' AS side, origin AS metro, outbound_from AS airport FROM fares
    UNION ALL
    SELECT *, 'destination', destination, outbound_to FROM fares
)
SELECT origin, destination, side, airport, count(snapshot_date) AS row_count,
       count(DISTINCT snapshot_date) AS days_seen, max(snapshot_date) AS last_seen, min(price) AS cheapest
FROM (SELECT DISTINCT origin, destination, side, metro FROM sides)
JOIN metro_airports USING (metro)
LEFT JOIN sides USING (origin, destination, side, airport)
GROUP BY ALL
