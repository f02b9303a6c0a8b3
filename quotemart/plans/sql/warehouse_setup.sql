WITH dates (table_name, date, present) AS (
    SELECT 'raw_stage', snapshot_date, 1 FROM raw_stage
    UNION ALL SELECT 'asset_dim', launch_date, 1 FROM asset_dim
    UNION ALL SELECT 'date_dim', date, 1 FROM date_dim
    UNION ALL SELECT 'snapshot_fact', snapshot_date, 1 FROM snapshot_fact
    UNION ALL SELECT unnest(['raw_stage', 'asset_dim', 'date_dim', 'snapshot_fact']), NULL, NULL
)
SELECT table_name, count(present) AS row_count, count(DISTINCT date) AS date_count,
       min(date) AS first_date, max(date) AS last_date
FROM dates
GROUP BY table_name
