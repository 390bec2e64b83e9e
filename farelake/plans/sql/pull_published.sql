SELECT snapshot_date, site, origin, destination, depart_date, return_date, pulled,
       count(*) AS row_count, min(price) AS cheapest, max(snapshot_datetime) AS newest,
       count(outbound_from) AS with_airport
FROM (SELECT *, false AS pulled FROM local_fares
      UNION ALL BY NAME
      SELECT *, true AS pulled
      FROM {{newest_fares}}
      ANTI JOIN local_fares USING (snapshot_date, site, origin, destination, depart_date, return_date))
GROUP BY ALL
