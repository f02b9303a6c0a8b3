WITH board AS (
    SELECT asset_key, max(snapshot_date) AS last_date, last(price ORDER BY snapshot_date) AS last_price,
           first(snapshot_date ORDER BY price DESC, snapshot_date) AS peak_date, max(price) AS peak_price
    FROM ${daily_prices}
    GROUP BY asset_key
),
labels AS (SELECT * FROM asset_dim QUALIFY row_number() OVER (PARTITION BY asset_key ORDER BY coin_id, name) = 1)
SELECT asset_key, coin_id, name, last_date, last_price, peak_date, peak_price,
       (peak_price - last_price) / peak_price AS below_peak, max(last_date) OVER () - last_date AS days_silent
FROM board LEFT JOIN labels USING (asset_key)
