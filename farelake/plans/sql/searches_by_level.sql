-- The searches due under every level's tiers on the days of a relation named search_days.
WITH reach AS (
    SELECT n::INT AS n, tiers.*
    FROM range(1, 366) AS horizon(n)
    JOIN tiers ON max_days_out >= n
    QUALIFY row_number() OVER (PARTITION BY level_no, n ORDER BY max_days_out, tier_id) = 1
), visits AS (
    SELECT *, search_date + n AS base_date, n - 6 * ((base_date - DATE '0001-01-01' + 1) // 7) AS k
    FROM search_days, reach
    WHERE k % every_days = 0
), grids AS (
    SELECT *,
           list_filter(flatten([[[a, b] FOR b IN day_offsets] FOR a IN day_offsets]),
                       lambda pair: n + pair[1] >= 1 AND nights + pair[2] - pair[1] >= 1) AS grid
    FROM visits
    JOIN {{routes_validated}} ON weekday = isodow(base_date) - 1
), turns AS (
    SELECT *, list_filter(grid, lambda pair: pair <> [0, 0]) AS others,
           if(list_contains(grid, [0, 0]), [[0, 0]], []) AS fixed, combos_per_visit - len(fixed) AS t
    FROM grids
), kept AS (
    SELECT *, unnest(CASE WHEN len(grid) > combos_per_visit
                          THEN fixed || [others[(-k // every_days * t + i) % nullif(len(others), 0) + 1]
                                         FOR i IN range(t)]
                          ELSE grid END) AS pair
    FROM turns
)
SELECT level_no, level_name, search_date, route_id, base_date, tier_id, site, origin, destination,
       base_date + pair[1] AS depart_date, base_date + nights + pair[2] AS return_date, nonstop_only
FROM kept
WHERE pair IS NOT NULL
