WITH quotes AS ${daily_quotes},
stored AS (
    SELECT snapshot_date, market_cap_usd, true AS covered FROM quotes
    UNION ALL
    SELECT snapshot_date, market_cap_usd, false FROM snapshot_fact ANTI JOIN quotes USING (snapshot_date)
),
unseen AS (SELECT min(snapshot_date) AS first_date FROM quotes ANTI JOIN asset_dim USING (coin_id) GROUP BY coin_id),
dates AS (
    SELECT snapshot_date, covered, count(*) AS rows_after,
           (SELECT count(*) FROM snapshot_fact WHERE snapshot_date = stored.snapshot_date) AS rows_before,
           (SELECT count(*) FROM unseen WHERE first_date = stored.snapshot_date) AS new_assets,
           sum(market_cap_usd) FILTER (isfinite(market_cap_usd)) AS total_cap
    FROM stored
    GROUP BY snapshot_date, covered
)
SELECT snapshot_date,
       CASE WHEN NOT covered THEN 'kept' WHEN rows_before = 0 THEN 'added' ELSE 'replaced' END AS action,
       rows_before, rows_after, new_assets, total_cap
FROM dates
