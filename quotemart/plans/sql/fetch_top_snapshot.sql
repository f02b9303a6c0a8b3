SELECT coin_id, nullif(symbol, '') AS symbol, nullif(name, '') AS name,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank, snapshot_date
FROM ${latest_dollar_items}
QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) <= 10
