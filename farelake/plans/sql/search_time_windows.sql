WITH given AS (
    SELECT *, if(window_name LIKE 'outbound%', depart_date, return_date)::TIMESTAMP AS midnight
    FROM (UNPIVOT searches ON outbound_takeoff, return_takeoff, outbound_landing, return_landing
          INTO NAME window_name VALUE typed)
    WHERE trim(typed, ' ') <> ''
)
SELECT search_id, window_name, start_min IS NOT NULL AS valid,
       midnight + to_minutes(start_min) AS start_at, midnight + to_minutes(end_min) AS end_at,
       end_min - start_min AS minutes
FROM given
LEFT JOIN {{window_texts}} AS known ON given.typed = known.typed AND (window_name LIKE '%landing' OR end_min < 1440)
