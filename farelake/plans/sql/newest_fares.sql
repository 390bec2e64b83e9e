FROM fares
QUALIFY rank() OVER (PARTITION BY snapshot_date, site, origin, destination, depart_date, return_date
                     ORDER BY snapshot_datetime DESC) = 1
