WITH observations AS (
    SELECT origin, destination, (depart_date - snapshot_date)::INT AS days_out, min(price) AS seen,
           min(min(price)) OVER (PARTITION BY origin, destination, depart_date, return_date) AS low
    FROM fares
    WHERE price BETWEEN 20 AND 20000
    GROUP BY origin, destination, depart_date, return_date, snapshot_date
)
SELECT origin, destination, days_out, count(*) AS observations, median(seen) AS median_price,
       avg(seen / low) AS avg_ratio, count(*) FILTER (seen = low) AS at_low
FROM observations
GROUP BY ALL
