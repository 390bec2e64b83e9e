SELECT seq, snapshot_date, run_id, shard, site, lag(seq) OVER shard_run AS previous_seq,
       epoch(started_at - lag(started_at) OVER shard_run) AS gap_seconds
FROM {{distinct_records}}
WHERE started_at IS NOT NULL AND site IN ('polled', 'oneway', 'entity', 'combo')
WINDOW shard_run AS (PARTITION BY snapshot_date, run_id, shard ORDER BY started_at, seq)
QUALIFY gap_seconds < 240
