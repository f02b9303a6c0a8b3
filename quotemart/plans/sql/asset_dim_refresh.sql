WITH spelled AS (
    SELECT coin_id, symbol, name FROM raw_stage
    WHERE coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT asset_key, coin_id, coalesce(spelled.symbol, known.symbol) AS symbol,
       coalesce(spelled.name, known.name) AS name, category, launch_date,
       CASE WHEN spelled.name IS NULL OR (spelled.symbol = known.symbol AND spelled.name = known.name)
            THEN 'unchanged' ELSE 'updated' END AS action
FROM asset_dim AS known LEFT JOIN spelled USING (coin_id)
UNION ALL
SELECT (SELECT coalesce(max(asset_key), 0) FROM asset_dim) + row_number() OVER (ORDER BY coin_id),
       coin_id, symbol, name, '', NULL, 'inserted'
FROM spelled ANTI JOIN asset_dim USING (coin_id)
