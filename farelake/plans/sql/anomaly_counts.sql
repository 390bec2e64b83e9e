WITH counts AS (
    SELECT count(nullif(COLUMNS(* EXCLUDE (site, snapshot_date)), false)) FROM {{anomaly_flags}}
)
UNPIVOT counts ON COLUMNS(*) INTO NAME anomaly VALUE row_count
