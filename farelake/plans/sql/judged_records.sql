-- The records that count for the breaker, each with the failures in a row up to it.
SELECT *, count(*) FILTER (outcome = 'failed')
              OVER (PARTITION BY snapshot_date, run_id, shard, successes ORDER BY seq) AS in_row
FROM (SELECT *, count(*) FILTER (outcome <> 'failed')
                    OVER (PARTITION BY snapshot_date, run_id, shard ORDER BY seq) AS successes
      FROM {{distinct_records}}
      WHERE outcome <> 'skipped' AND error_type IS DISTINCT FROM 'SourceUnavailableError')
