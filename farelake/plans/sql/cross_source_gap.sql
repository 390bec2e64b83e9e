WITH prices AS (
    SELECT snapshot_date, site, origin, destination, depart_date, return_date, min(price) AS price
    FROM fares
    WHERE currency = 'USD' AND price IS NOT NULL
    GROUP BY ALL
)
SELECT origin, destination, a.site AS site_a, b.site AS site_b, count(*) AS comparisons,
       count(*) FILTER (b.price > a.price) AS a_cheaper, count(*) FILTER (b.price < a.price) AS b_cheaper,
       median(b.price - a.price) AS median_gap, max(abs(b.price - a.price)) AS max_abs_gap
FROM prices AS a
JOIN prices AS b USING (snapshot_date, origin, destination, depart_date, return_date)
WHERE a.site < b.site
GROUP BY ALL
