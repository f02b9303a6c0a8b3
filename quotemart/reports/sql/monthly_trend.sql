SELECT asset_key, date_trunc('month', snapshot_date)::DATE AS month_start,
       (SELECT min(coin_id) FROM asset_dim WHERE asset_key = days.asset_key) AS coin_id,
       count(price) AS priced_days,
       first(price ORDER BY snapshot_date) FILTER (price IS NOT NULL) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY snapshot_date) FILTER (price IS NOT NULL) AS close_price,
       avg(cap) AS avg_cap, sum(volume) AS total_volume
FROM ${daily_series} AS days
GROUP BY asset_key, month_start
HAVING count(price) > 0
