FROM fares WHERE snapshot_date = (SELECT max(snapshot_date) FROM fares)
