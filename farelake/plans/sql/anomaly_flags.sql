-- Every fare's site and day, with one flag per anomaly.
WITH gaps AS (
    SELECT *, outbound_duration_min - date_diff('minute', outbound_depart, outbound_arrive) AS out_gap,
              return_duration_min - date_diff('minute', return_depart, return_arrive) AS back_gap
    FROM fares
)
SELECT site, snapshot_date,
       price < 20 AS price_low,
       price > 20000 AS price_high,
       coalesce(price, 0) <= 0 AS price_missing,
       return_depart < outbound_arrive AS return_before_arrival,
       least(outbound_duration_min, return_duration_min) < 30 AS leg_short,
       greatest(outbound_duration_min, return_duration_min) > 3000 AS leg_long,
       least(outbound_stops, return_stops) < 0 AS negative_stops,
       outbound_stops = 0 AND outbound_layover_min > 0
           OR return_stops = 0 AND return_layover_min > 0 AS nonstop_with_layover,
       outbound_stops > 0 AND outbound_layover_min IS NULL
           OR return_stops > 0 AND return_layover_min IS NULL AS connection_without_layover,
       out_gap % 15 <> 0 OR back_gap % 15 <> 0 OR greatest(abs(out_gap), abs(back_gap)) > 1560 AS clock_mismatch
FROM gaps
