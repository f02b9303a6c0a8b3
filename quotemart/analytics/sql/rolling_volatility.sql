SELECT asset_key, snapshot_date, log_return, count(*) OVER last_30 AS observations,
       CASE WHEN observations >= 20 THEN stddev_samp(log_return) OVER last_30 * sqrt(365) END AS volatility
FROM ${daily_returns}
WINDOW last_30 AS (PARTITION BY asset_key ORDER BY snapshot_date RANGE INTERVAL 29 DAYS PRECEDING)
