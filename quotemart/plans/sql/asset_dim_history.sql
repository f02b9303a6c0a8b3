WITH days AS (
    SELECT coin_id, symbol, name, snapshot_date FROM raw_stage
    WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY fetched_at DESC, row_id DESC) = 1
),
starts AS (
    SELECT * FROM days
    QUALIFY [symbol, name] IS DISTINCT FROM lag([symbol, name]) OVER (PARTITION BY coin_id ORDER BY snapshot_date)
)
SELECT coin_id, row_number() OVER versions AS version, symbol, name, snapshot_date AS valid_from,
       lead(snapshot_date) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY coin_id ORDER BY snapshot_date)
