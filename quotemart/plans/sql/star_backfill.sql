WITH first_rows AS (
    SELECT * FROM raw_stage
    WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date, symbol, name) = 1
),
assets AS (
    SELECT coin_id, symbol, name, row_number() OVER (ORDER BY snapshot_date, coin_id) AS asset_key FROM first_rows
)
SELECT coin_id, snapshot_date, asset_key, dense_rank() OVER (ORDER BY snapshot_date) AS date_key,
       assets.symbol, assets.name,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank
FROM ${daily_quotes} JOIN assets USING (coin_id)
