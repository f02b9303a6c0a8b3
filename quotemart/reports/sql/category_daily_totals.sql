WITH coins AS (SELECT asset_key, min(coin_id) AS coin_id FROM asset_dim GROUP BY asset_key),
memberships AS (
    SELECT asset_key, unnest(list_distinct(categories)) AS listed FROM coins JOIN ${current_profiles} USING (coin_id)
)
SELECT snapshot_date, coalesce(listed, '') AS category, count(*) AS assets, sum(cap) AS total_cap, sum(share) AS share
FROM ${daily_caps} LEFT JOIN memberships USING (asset_key)
GROUP BY snapshot_date, category
