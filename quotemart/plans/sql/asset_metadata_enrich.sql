WITH details AS (
    SELECT coin_id, array_to_string(categories, ', ') AS listed, profile ->> 'genesis_date' AS genesis
    FROM ${current_profiles}
    WHERE coalesce(json_type(profile, 'categories'), 'NULL') = 'NULL' OR list_count(categories) = len(categories)
)
SELECT asset_key, coin_id, symbol, name, coalesce(listed, '') AS category,
       CASE WHEN regexp_full_match(genesis, '\d{4}-\d\d-\d\d') THEN try_cast(genesis AS DATE) END AS launch_date
FROM asset_dim LEFT JOIN details USING (coin_id)
