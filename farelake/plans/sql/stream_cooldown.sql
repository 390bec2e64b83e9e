SELECT connection_id, runs, coalesce(refusals, 0) AS refusals, refused_at, refusal, cooldown_until
FROM (SELECT connection_id, count(*) AS runs FROM runs GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY connection_id) AS refusals
           FROM {{refused_runs}}
           QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY refused_at DESC, refused_run DESC) = 1)
    USING (connection_id)
