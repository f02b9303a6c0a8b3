WITH volumes AS (SELECT * FROM ${daily_series} WHERE volume IS NOT NULL)
SELECT today.asset_key, today.snapshot_date, today.volume AS volume_24h_usd, median(earlier.volume) AS baseline,
       today.volume / baseline AS ratio
FROM volumes AS today JOIN volumes AS earlier USING (asset_key)
WHERE today.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 30
GROUP BY today.asset_key, today.snapshot_date, today.volume
HAVING count(*) >= 10 AND ratio > 3
