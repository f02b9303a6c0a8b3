SELECT asset_key, snapshot_date, avg(price) OVER last_7 AS sma_7, avg(price) OVER last_30 AS sma_30,
       count(*) OVER last_30 AS days_30, sum(price * volume) OVER last_30 / sum(volume) OVER last_30 AS vwap_30
FROM ${daily_prices}
WINDOW last_7 AS (PARTITION BY asset_key ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY asset_key ORDER BY snapshot_date RANGE INTERVAL 29 DAYS PRECEDING)
