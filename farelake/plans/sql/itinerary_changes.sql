WITH listed AS (
    SELECT snapshot_date, site, origin, destination, depart_date, return_date,
           {'outbound_depart': outbound_depart, 'return_depart': return_depart, 'airline': outbound_airline} AS flights,
           min(CASE currency
                   WHEN 'USD' THEN price
                   WHEN 'EUR' THEN round(price::DECIMAL(24, 6) * usd_per_eur::DECIMAL(12, 8), 2)::DOUBLE
               END) AS usd
    FROM {{newest_fares}} AS kept
    ASOF LEFT JOIN (FROM fx_rates WHERE usd_per_eur IS NOT NULL) AS rates ON snapshot_date >= rate_date
    GROUP BY ALL
), looks AS (
    SELECT *, lag(look) OVER (PARTITION BY site, origin, destination, depart_date, return_date
                              ORDER BY look) AS previous_date
    FROM (SELECT DISTINCT snapshot_date AS look, site, origin, destination, depart_date, return_date FROM listed)
), compared AS (
    SELECT look, site, origin, destination, depart_date, return_date, flights, previous_date,
           bool_or(snapshot_date = look) AS is_listed, bool_or(snapshot_date < look) AS was_listed,
           min(usd) FILTER (snapshot_date = look) AS price, min(usd) FILTER (snapshot_date < look) AS previous_price
    FROM looks
    JOIN listed USING (site, origin, destination, depart_date, return_date)
    WHERE snapshot_date IN (look, previous_date)
    GROUP BY ALL
)
SELECT look AS snapshot_date, site, origin, destination, depart_date, return_date, flights.outbound_depart,
       flights.return_depart, flights.airline AS outbound_airline, previous_date,
       CASE WHEN NOT was_listed THEN 'new' WHEN NOT is_listed THEN 'gone' ELSE 'repriced' END AS change,
       price, previous_price
FROM compared
WHERE is_listed <> was_listed OR price IS DISTINCT FROM previous_price
