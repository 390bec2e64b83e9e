-- Every well-formed window text of the routes and searches, with its bounds in minutes.
WITH texts AS (
    SELECT unnest([outbound_takeoff, return_takeoff, outbound_landing, return_landing]) AS typed FROM routes
    UNION
    SELECT unnest([outbound_takeoff, return_takeoff, outbound_landing, return_landing]) FROM searches
), bounds AS (
    SELECT typed, list_transform(string_split(typed, ','), lambda bound:
               CASE WHEN trim(bound, ' ') SIMILAR TO '(\+[0-9]{1,2}@)?([01][0-9]|2[0-3])[0-5][0-9]'
                    THEN coalesce(try_cast(regexp_extract(bound, '([0-9]+)@', 1) AS INT), 0) * 1440
                         + trim(bound)[-4:-3]::INT * 60 + trim(bound)[-2:]::INT
               END) AS minutes
    FROM texts
)
SELECT typed, minutes[1] AS start_min, minutes[2] AS end_min
FROM bounds
WHERE len(minutes) = 2 AND minutes[1] <= minutes[2]
