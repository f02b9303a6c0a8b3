WITH islands AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY asset_key, price ORDER BY snapshot_date))::INT AS island
    FROM ${daily_prices}
)
SELECT asset_key, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS run_days,
       price AS price_usd
FROM islands
GROUP BY asset_key, price, island
HAVING count(*) >= 5
