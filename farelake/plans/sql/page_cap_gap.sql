SELECT origin, destination, count(*) AS searches, avg(pages_available) AS avg_available,
       avg(pages_fetched) AS avg_fetched, count(*) FILTER (pages_available > pages_fetched) AS capped
FROM {{distinct_records}}
GROUP BY ALL
