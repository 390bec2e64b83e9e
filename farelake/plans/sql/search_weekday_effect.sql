SELECT site, (isodow(later.snapshot_date) - 1)::INT AS weekday, count(*) AS moves,
       count(*) FILTER (later.price > earlier.price) AS rises,
       count(*) FILTER (later.price < earlier.price) AS falls,
       avg(later.price / earlier.price) AS avg_ratio
FROM {{dollar_prices}} AS earlier
JOIN {{dollar_prices}} AS later USING (site, origin, destination, depart_date, return_date)
WHERE later.snapshot_date = earlier.snapshot_date + 1
GROUP BY ALL
