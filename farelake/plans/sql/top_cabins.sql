SELECT row_number() OVER (ORDER BY row_count DESC, cabin)::INT AS cabin_rank, *
FROM (SELECT coalesce(cabin_class, '(null)') AS cabin, count(*) AS row_count FROM fares GROUP BY ALL)
QUALIFY cabin_rank <= 6
