WITH classed AS (
    SELECT site, origin, destination, price,
           coalesce(home.airports, [origin]) AS homes, coalesce(away.airports, [destination]) AS aways,
           CASE WHEN NOT list_contains(homes, outbound_from) OR NOT list_contains(homes, return_to)
                     OR NOT list_contains(aways, outbound_to) OR NOT list_contains(aways, return_from) THEN 'off'
                WHEN outbound_from || outbound_to || return_from || return_to IS NULL THEN 'unknown'
                ELSE 'on'
           END AS kind
    FROM fares
    LEFT JOIN {{metro_areas}} AS home ON home.metro = origin
    LEFT JOIN {{metro_areas}} AS away ON away.metro = destination
)
SELECT site, origin, destination,
       count(*) FILTER (kind = 'on') AS on_route, count(*) FILTER (kind = 'off') AS off_route,
       count(*) FILTER (kind = 'unknown') AS unknown_ends,
       min(price) FILTER (kind = 'on') AS cheapest_on_route, min(price) FILTER (kind = 'off') AS cheapest_off_route
FROM classed
GROUP BY ALL
