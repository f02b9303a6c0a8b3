-- Every pair of twins, found by comparing all pairs. Only for small tables.
WITH returns AS ${daily_returns}
SELECT a.asset_key AS asset_key_a, b.asset_key AS asset_key_b, count(*) AS shared_days,
       corr(a.log_return, b.log_return) AS correlation
FROM returns AS a JOIN returns AS b USING (snapshot_date)
WHERE a.asset_key < b.asset_key
GROUP BY ALL
HAVING shared_days >= 60 AND isfinite(correlation) AND correlation >= 0.95
