SELECT snapshot_date, run_id, shard, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) FILTER (outcome = 'failed') AS failed, coalesce(sum(rows_kept), 0)::BIGINT AS rows_kept
FROM {{distinct_records}}
GROUP BY ALL
