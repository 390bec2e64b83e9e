WITH queued AS (
    SELECT *, (row_number() OVER (PARTITION BY snapshot_date, run_id ORDER BY seq) - 1) // 25 AS part
    FROM {{distinct_records}}
), carried AS (
    SELECT snapshot_date, run_id, part, count(*) AS fare_count
    FROM (SELECT DISTINCT run_id, part, snapshot_date, site, origin, destination, depart_date, return_date
          FROM queued)
    NATURAL JOIN fares
    GROUP BY ALL
)
SELECT min(seq) AS first_seq, snapshot_date, run_id, max(seq) AS last_seq, count(*) AS records,
       coalesce(max(fare_count), 0) AS fare_rows,
       'snapshots/snapshot_date=' || snapshot_date || '/'
           || regexp_replace(run_id || printf('-%06d', min(seq)), '[^A-Za-z0-9._-]', '-', 'g') || '.parquet'
           AS object_key,
       contains(object_key, '..') OR contains(object_key, '//') AS unsafe
FROM queued
LEFT JOIN carried USING (snapshot_date, run_id, part)
GROUP BY snapshot_date, run_id, part
