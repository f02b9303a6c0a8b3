WITH keys (table_name, column_name, key_value, partner) AS (
    SELECT 'asset_dim', 'asset_key', asset_key::VARCHAR, coin_id FROM asset_dim
    UNION ALL SELECT 'asset_dim', 'coin_id', coin_id, asset_key::VARCHAR FROM asset_dim
    UNION ALL SELECT 'date_dim', 'date_key', date_key::VARCHAR, date::VARCHAR FROM date_dim
    UNION ALL SELECT 'date_dim', 'date', date::VARCHAR, date_key::VARCHAR FROM date_dim
)
SELECT table_name, column_name, key_value, count(*) AS row_count, count(DISTINCT partner) AS partners
FROM keys
GROUP BY table_name, column_name, key_value
HAVING count(*) > 1
