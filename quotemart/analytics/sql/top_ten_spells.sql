WITH caps AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS days_ago FROM ${daily_caps}),
leaders AS (
    SELECT *, days_ago - row_number() OVER (PARTITION BY asset_key ORDER BY days_ago) AS spell
    FROM caps
    WHERE position <= 10
)
SELECT asset_key, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS market_days,
       min(position) AS best_position, min(days_ago) = 1 AS is_open
FROM leaders
GROUP BY asset_key, spell
