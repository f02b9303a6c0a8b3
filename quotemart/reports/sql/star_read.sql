SELECT asset_key, coin_id, symbol, name, category, launch_date,
       date, year, quarter, month, day, day_of_week, week, is_weekend,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank
FROM snapshot_fact JOIN asset_dim USING (asset_key) JOIN date_dim USING (date_key)
