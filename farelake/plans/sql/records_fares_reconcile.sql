WITH recorded AS (
    SELECT snapshot_date, site, origin, destination, depart_date, return_date,
           count(*) AS searches, sum(rows_kept)::BIGINT AS kept
    FROM {{distinct_records}}
    GROUP BY ALL
), published AS (
    SELECT snapshot_date, site, origin, destination, depart_date, return_date, count(*) AS found
    FROM fares
    GROUP BY ALL
)
SELECT snapshot_date, site, origin, destination, depart_date, return_date,
       coalesce(searches, 0) AS records, coalesce(kept, 0) AS rows_recorded, coalesce(found, 0) AS rows_published,
       CASE WHEN searches IS NULL THEN 'unrecorded' WHEN found IS NULL THEN 'lost'
            WHEN found < kept THEN 'short' ELSE 'excess' END AS status
FROM recorded
NATURAL FULL JOIN published
WHERE rows_recorded <> rows_published
