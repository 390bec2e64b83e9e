WITH priced AS (
    SELECT *, CASE currency
                  WHEN 'USD' THEN price
                  WHEN 'EUR' THEN round(price::DECIMAL(24, 6) * usd_per_eur::DECIMAL(12, 8), 2)::DOUBLE
              END AS usd
    FROM {{newest_fares}} AS kept
    ASOF LEFT JOIN (FROM fx_rates WHERE usd_per_eur IS NOT NULL) AS rates ON snapshot_date >= rate_date
), daily AS (
    SELECT origin, destination, depart_date, return_date, snapshot_date, min(usd) AS cheapest_usd,
           first(site ORDER BY usd, site) FILTER (usd IS NOT NULL) AS site,
           count(price) - count(usd) AS unconverted
    FROM priced
    GROUP BY ALL
)
SELECT *, min(cheapest_usd) OVER (PARTITION BY origin, destination, depart_date, return_date
                                  ORDER BY snapshot_date) AS lowest_so_far
FROM daily
