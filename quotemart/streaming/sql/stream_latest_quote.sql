SELECT coin_id, row_id, fetched_at, symbol, price_usd, max(price_usd) OVER coin AS high_price,
       min(price_usd) OVER coin AS low_price, count(*) OVER coin AS quotes
FROM raw_stage
WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
WINDOW coin AS (PARTITION BY coin_id)
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, row_id DESC) = 1
