WITH unseen AS (
    SELECT * FROM raw_stage ANTI JOIN asset_dim USING (coin_id)
    WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date, symbol, name) = 1
)
SELECT asset_key, coin_id, symbol, name, category, launch_date, false AS is_new FROM asset_dim
UNION ALL
SELECT (SELECT coalesce(max(asset_key), 0) FROM asset_dim) + row_number() OVER (ORDER BY snapshot_date, coin_id),
       coin_id, symbol, name, '', NULL, true
FROM unseen
