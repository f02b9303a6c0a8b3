WITH loadable AS (SELECT * FROM raw_stage JOIN date_dim ON date = snapshot_date)
SELECT date_key, asset_key,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank, snapshot_date
FROM loadable JOIN asset_dim USING (coin_id)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM loadable)
