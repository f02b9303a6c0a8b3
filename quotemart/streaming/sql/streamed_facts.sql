-- The facts that the stream of listings leaves, without the surrogate keys, which depend on the batches.
SELECT coin_id, snapshot_date, price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank
FROM ${latest_dollar_items}
