WITH prices AS (
    SELECT * FROM ${listing_items}
    WHERE coin_id IS NOT NULL AND price_usd > 0
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, vs_currency, coin_id ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
),
ratios AS (
    SELECT snapshot_date AS run_date, other.vs_currency, other.price_usd / dollar.price_usd AS ratio
    FROM prices AS other JOIN prices AS dollar USING (snapshot_date, coin_id)
    WHERE dollar.vs_currency = 'usd' AND other.vs_currency <> 'usd'
)
SELECT run_date, vs_currency, count(*) AS coins, median(ratio) AS units_per_usd,
       min(ratio) AS low_ratio, max(ratio) AS high_ratio
FROM ratios
GROUP BY run_date, vs_currency
