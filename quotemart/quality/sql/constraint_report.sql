WITH counts (table_name, column_name, row_count, filled) AS (
    SELECT 'asset_dim', 'asset_key', count(*), count(asset_key) FROM asset_dim
    UNION ALL SELECT 'asset_dim', 'coin_id', count(*), count(coin_id) FROM asset_dim
    UNION ALL SELECT 'date_dim', 'date_key', count(*), count(date_key) FROM date_dim
    UNION ALL SELECT 'date_dim', 'date', count(*), count(date) FROM date_dim
    UNION ALL SELECT 'snapshot_fact', 'date_key', count(*), count(date_key) FROM snapshot_fact
    UNION ALL SELECT 'snapshot_fact', 'asset_key', count(*), count(asset_key) FROM snapshot_fact
    UNION ALL SELECT 'snapshot_fact', 'snapshot_date', count(*), count(snapshot_date) FROM snapshot_fact
    UNION ALL SELECT 'raw_stage', 'coin_id', count(*), count(coin_id) FROM raw_stage
    UNION ALL SELECT 'raw_stage', 'snapshot_date', count(*), count(snapshot_date) FROM raw_stage
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed FROM counts
