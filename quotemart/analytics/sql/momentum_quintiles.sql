WITH closes AS (
    SELECT asset_key, date_trunc('month', snapshot_date) AS month, last(price ORDER BY snapshot_date) AS price
    FROM ${daily_prices}
    GROUP BY asset_key, month
),
growths AS (
    SELECT later.asset_key, later.month, later.price / earlier.price AS growth
    FROM closes AS later JOIN closes AS earlier USING (asset_key)
    WHERE later.month = earlier.month + INTERVAL 1 MONTH
),
formed AS (
    SELECT asset_key, month + INTERVAL 1 MONTH AS held_month,
           5 * (row_number() OVER (PARTITION BY month ORDER BY growth, asset_key) - 1)
           // count(*) OVER (PARTITION BY month) + 1 AS quintile
    FROM growths
)
SELECT held_month::DATE AS month_start, quintile, count(*) AS assets, count(growth) AS survivors,
       avg(growth) AS mean_growth
FROM formed LEFT JOIN growths ON growths.asset_key = formed.asset_key AND month = held_month
WHERE held_month <= (SELECT max(month) FROM closes)
GROUP BY held_month, quintile
