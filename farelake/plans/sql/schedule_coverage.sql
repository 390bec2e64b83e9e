SELECT snapshot_date, count(was_due) AS expected, count(was_found) AS found,
       count(*) - count(was_found) AS missing, count(*) - count(was_due) AS extra,
       greatest(2, round_even(expected / 20, 0))::BIGINT AS allowed, missing > allowed AS serious,
       snapshot_date >= (SELECT max(snapshot_date) - 6 FROM fares) AS audited
FROM {{due_and_found}}
GROUP BY snapshot_date
