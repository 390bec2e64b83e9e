SELECT run_base, connection_id, started_at, refused_run, refusal, cooldown_until
FROM runs
JOIN {{refused_runs}} USING (connection_id)
WHERE refused_run <> run_base AND refused_at <= started_at AND started_at < cooldown_until
QUALIFY row_number() OVER (PARTITION BY run_base ORDER BY refused_at DESC, refused_run DESC) = 1
