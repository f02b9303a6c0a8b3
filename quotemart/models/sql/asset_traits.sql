-- The assets that are clustered, with the traits that they are clustered by.
SELECT asset_key, avg(log_return) AS mean_return, stddev_samp(log_return) AS volatility, ln(avg(cap)) AS log_cap
FROM ${daily_series} LEFT JOIN ${daily_returns} USING (asset_key, snapshot_date)
GROUP BY ALL
HAVING count(log_return) >= 30 AND count(cap) > 0
