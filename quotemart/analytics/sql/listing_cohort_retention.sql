WITH months AS (SELECT DISTINCT asset_key, date_trunc('month', snapshot_date)::DATE AS month FROM snapshot_fact),
followed AS (
    SELECT asset_key, min(month) AS cohort_month,
           unnest(generate_series(0, date_diff('month', min(month), (SELECT max(month) FROM months)))) AS months_since
    FROM months
    GROUP BY asset_key
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(month) AS active_assets,
       active_assets / cohort_size AS retention
FROM followed
LEFT JOIN months ON months.asset_key = followed.asset_key AND date_diff('month', cohort_month, month) = months_since
GROUP BY cohort_month, months_since
