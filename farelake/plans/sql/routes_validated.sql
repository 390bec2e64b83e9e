WITH weekdays AS (
    SELECT unnest(range(7))::INT AS number,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS spelt
), bad_windows AS (
    SELECT route_id
    FROM (UNPIVOT routes ON outbound_takeoff, return_takeoff, outbound_landing, return_landing
          INTO NAME window_name VALUE typed) AS given
    ANTI JOIN {{window_texts}} AS known
        ON given.typed = known.typed AND (window_name LIKE '%landing' OR end_min < 1440)
    WHERE trim(given.typed, ' ') <> ''
), typed AS (
    SELECT route_id, nights, coalesce(nullif(trim(site, ' '), ''), 'polled') AS site,
           upper(nullif(trim(origin, ' '), '')) AS origin, upper(nullif(trim(destination, ' '), '')) AS destination,
           coalesce(lower(trim(base_weekday, ' ')), '4') AS day_text,
           coalesce(nullif(lower(trim(nonstop, ' ')), ''), 'true') AS nonstop
    FROM routes
), judged AS (
    SELECT *, CASE WHEN coalesce(nights, -1) < 0 THEN 'nights'
                   WHEN origin IS NULL OR destination IS NULL THEN 'place'
                   WHEN number IS NULL THEN 'weekday'
                   WHEN nonstop NOT IN ('true', 'false') THEN 'nonstop'
                   WHEN route_id IN (FROM bad_windows) THEN 'window'
              END AS fault
    FROM typed
    LEFT JOIN weekdays ON day_text = number::VARCHAR OR (length(day_text) >= 3 AND starts_with(spelt, day_text))
)
SELECT route_id, fault AS "error", site, origin, destination, nights, number AS weekday,
       nonstop = 'true' AS nonstop_only
FROM judged WHERE fault IS NULL
UNION ALL BY NAME
SELECT route_id, fault AS "error" FROM judged WHERE fault IS NOT NULL
