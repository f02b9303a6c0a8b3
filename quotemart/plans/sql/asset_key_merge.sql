WITH owners AS (
    SELECT asset_key, first(coin_id ORDER BY insert_ts, coin_id) AS coin_id FROM asset_dim GROUP BY asset_key
),
moves AS (SELECT asset_key, min(asset_key) OVER (PARTITION BY coin_id) AS surviving_key FROM owners)
SELECT DISTINCT date_key, coalesce(surviving_key, asset_key) AS asset_key,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank,
       snapshot_date, insert_ts
FROM snapshot_fact LEFT JOIN moves USING (asset_key)
