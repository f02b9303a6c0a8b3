WITH stored AS (
    SELECT coin_id, snapshot_date, asset_key, price_usd
    FROM snapshot_fact AS fact JOIN asset_dim USING (asset_key)
    QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY fact.insert_ts DESC, price_usd DESC) = 1
)
SELECT coin_id, snapshot_date, staged.price_usd AS stage_price, stored.price_usd AS fact_price,
       CASE WHEN stored.asset_key IS NULL THEN 'stage_only' WHEN staged.row_id IS NULL THEN 'fact_only'
            WHEN stage_price IS NOT DISTINCT FROM fact_price THEN 'equal' ELSE 'differs' END AS status
FROM ${daily_quotes} AS staged FULL JOIN stored USING (coin_id, snapshot_date)
