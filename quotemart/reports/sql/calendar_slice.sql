SELECT year, quarter, month, is_weekend, count(*) AS asset_days, count(DISTINCT asset_key) AS assets,
       sum(volume) AS total_volume, avg(cap) AS avg_cap
FROM ${daily_series}
JOIN (SELECT DISTINCT date, year, quarter, month, is_weekend FROM date_dim) ON date = snapshot_date
WHERE cap IS NOT NULL OR volume IS NOT NULL
GROUP BY ROLLUP (year, quarter, month), ROLLUP (is_weekend)
HAVING count(*) > 0
