SELECT asset_key, snapshot_date, price AS price_usd, cap AS market_cap_usd, volume AS volume_24h_usd
FROM ${daily_series}
