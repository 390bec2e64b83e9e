WITH dates AS (
    SELECT n::INT AS days_out, DATE '2025-11-10' + days_out AS base_date,
           days_out - 6 * ((base_date - DATE '0001-01-01' + 1) // 7) AS k
    FROM range(1, 366) AS horizon(n)
)
SELECT route_id, base_date, days_out, tier_id, ((k % every_days + every_days) % every_days)::INT AS slot,
       coalesce(slot = 0, false) AS due
FROM {{routes_validated}}
JOIN dates ON isodow(base_date) - 1 = weekday
LEFT JOIN tiers ON level_no = -1 AND max_days_out >= days_out
QUALIFY row_number() OVER (PARTITION BY route_id, base_date ORDER BY max_days_out, tier_id) = 1
