WITH prices AS (
    SELECT *, max(price) OVER (PARTITION BY asset_key ORDER BY snapshot_date) AS peak FROM ${daily_prices}
),
troughs AS (
    SELECT asset_key, snapshot_date AS trough, peak AS high, price / peak AS ratio
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY asset_key ORDER BY price / peak, snapshot_date) = 1
)
SELECT asset_key, 1 - ratio AS max_drawdown,
       min(snapshot_date) FILTER (ratio < 1 AND price = high) AS peak_date,
       min(trough) FILTER (ratio < 1) AS trough_date,
       min(snapshot_date) FILTER (ratio < 1 AND price >= high AND snapshot_date > trough) AS recovery_date
FROM prices JOIN troughs USING (asset_key)
GROUP BY asset_key, ratio
