SELECT coin_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
       first(price_usd ORDER BY fetched_at, row_id) AS open_price, max(price_usd) AS high_price,
       min(price_usd) AS low_price, last(price_usd ORDER BY fetched_at, row_id) AS close_price, count(*) AS quotes
FROM raw_stage
WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
  AND loaded_at BETWEEN fetched_at AND fetched_at + INTERVAL 24 HOURS
GROUP BY coin_id, hour_start
