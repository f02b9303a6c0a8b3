SELECT snapshot_date, row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC, coin_id) AS position,
       coin_id, symbol, name, price_usd, market_cap_usd
FROM ${daily_quotes}
WHERE isfinite(market_cap_usd)
QUALIFY position <= 10
