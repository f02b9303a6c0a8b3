SELECT nullif(coin_id, '') AS coin_id, nullif(symbol, '') AS symbol, nullif(name, '') AS name,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank, snapshot_date
FROM raw_stage
WHERE snapshot_date IS NOT NULL
