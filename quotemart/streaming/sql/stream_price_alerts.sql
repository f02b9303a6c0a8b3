WITH accepted AS (
    SELECT * FROM raw_stage
    WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    QUALIFY coalesce(fetched_at > max(fetched_at) OVER (
        PARTITION BY coin_id ORDER BY loaded_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT row_id, coin_id, fetched_at, price_usd,
       lag(price_usd) OVER (PARTITION BY coin_id ORDER BY fetched_at) AS previous_price,
       price_usd / previous_price AS ratio
FROM accepted
QUALIFY ratio > 1.2 OR ratio < 0.8
