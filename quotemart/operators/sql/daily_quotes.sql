-- The stage row fetched last for each coin and date.
SELECT *
FROM raw_stage
WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY fetched_at DESC, row_id DESC) = 1
