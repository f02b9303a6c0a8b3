WITH prices AS ${daily_prices},
days AS (
    SELECT asset_key, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
    FROM prices
    GROUP BY asset_key
)
SELECT days.asset_key, day AS snapshot_date, price AS price_usd, prices.snapshot_date AS price_date,
       price_date < day AS is_filled
FROM days ASOF JOIN prices ON prices.asset_key = days.asset_key AND prices.snapshot_date <= day
