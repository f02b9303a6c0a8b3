SELECT asset_key, snapshot_date, date_key,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank, insert_ts,
       count(*) OVER (PARTITION BY asset_key, snapshot_date) AS copies
FROM snapshot_fact
QUALIFY row_number() OVER (
    PARTITION BY asset_key, snapshot_date
    ORDER BY insert_ts DESC, price_usd DESC, market_cap_usd DESC, volume_24h_usd DESC,
             price_change_percentage_24h DESC, market_cap_rank DESC, date_key) = 1
