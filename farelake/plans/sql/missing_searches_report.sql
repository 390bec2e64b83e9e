SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date
                          ORDER BY depart_date, return_date, site, origin, destination)::INT AS missing_rank,
       'route-' || sha256(concat_ws('|', 'demo-salt', site, origin, destination, depart_date, return_date,
                                    'False'))[:12] AS route_label,
       depart_date, return_date, (depart_date - snapshot_date)::INT AS days_out
FROM {{due_and_found}}
WHERE was_found IS NULL AND snapshot_date >= (SELECT max(snapshot_date) - 6 FROM fares)
QUALIFY missing_rank <= 5
