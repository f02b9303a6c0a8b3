WITH kept AS (
    SELECT *, lower(vs_currency) AS currency, min(snapshot_date) OVER (PARTITION BY coin_id) AS first_date
    FROM ${listing_items}
    WHERE coin_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY currency, coin_id, snapshot_date ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
)
SELECT currency, coin_id, snapshot_date,
       dense_rank() OVER (ORDER BY currency) AS currency_key,
       dense_rank() OVER (ORDER BY first_date, coin_id) AS asset_key,
       dense_rank() OVER (ORDER BY snapshot_date) AS date_key,
       price_usd AS price, market_cap_usd AS market_cap, volume_24h_usd AS volume_24h
FROM kept
