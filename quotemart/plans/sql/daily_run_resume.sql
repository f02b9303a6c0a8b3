SELECT coin_id, snapshot_date,
       dense_rank() OVER (ORDER BY first_date, coin_id) AS asset_key,
       dense_rank() OVER (ORDER BY snapshot_date) AS date_key,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank
FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY coin_id) AS first_date FROM ${daily_quotes})
