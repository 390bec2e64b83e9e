WITH counts AS (
    UNPIVOT (SELECT count(*) AS day_rows, count(*) - count(COLUMNS('.*')) AS "\0" FROM {{latest_fares}})
    ON COLUMNS(* EXCLUDE (day_rows)) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count, null_count / day_rows AS null_rate,
       CASE WHEN column_name SIMILAR TO 'price|currency|outbound_(depart|arrive)|.*_stops' THEN 0
            WHEN column_name SIMILAR TO '.*_(airline|duration_min|from|to)' THEN 0.01
            WHEN column_name = 'cabin_class' THEN 0.05
       END::DOUBLE AS threshold,
       CASE WHEN null_rate > threshold THEN 'over_threshold'
            WHEN null_rate >= 0.999
                 AND column_name NOT SIMILAR TO 'price_prediction|.*_(fee|layover_.*|operated_by)' THEN 'empty'
            WHEN null_count > 0 THEN 'some_null'
            ELSE 'complete'
       END AS verdict
FROM counts
WHERE day_rows > 0
