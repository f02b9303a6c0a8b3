WITH items AS ${latest_dollar_items},
assets AS (
    SELECT coin_id, min(asset_key) AS asset_key FROM asset_dim GROUP BY coin_id
    UNION ALL
    SELECT coin_id,
           (SELECT coalesce(max(asset_key), 0) FROM asset_dim)
           + row_number() OVER (ORDER BY min(snapshot_date), coin_id)
    FROM items ANTI JOIN asset_dim USING (coin_id)
    GROUP BY coin_id
),
dates AS (
    SELECT date AS snapshot_date, min(date_key) AS date_key FROM date_dim GROUP BY date
    UNION ALL
    SELECT snapshot_date, (SELECT coalesce(max(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY snapshot_date)
    FROM items ANTI JOIN date_dim ON date = snapshot_date
    GROUP BY snapshot_date
)
SELECT coin_id, snapshot_date, asset_key, date_key,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank
FROM items JOIN assets USING (coin_id) JOIN dates USING (snapshot_date)
