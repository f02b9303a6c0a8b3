-- All finite reported price changes of each month.
SELECT date_trunc('month', snapshot_date)::DATE AS month_start, list(price_change_percentage_24h) AS changes
FROM raw_stage
WHERE snapshot_date IS NOT NULL AND isfinite(price_change_percentage_24h)
GROUP BY ALL
