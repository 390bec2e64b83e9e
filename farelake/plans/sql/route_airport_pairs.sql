SELECT route_id, coalesce(home.airport, origin) AS from_airport, coalesce(away.airport, destination) AS to_airport,
       site, origin, destination, count(*) OVER (PARTITION BY route_id)::INT AS requests
FROM {{routes_validated}}
LEFT JOIN metro_airports AS home ON home.metro = origin
LEFT JOIN metro_airports AS away ON away.metro = destination
WHERE "error" IS NULL
