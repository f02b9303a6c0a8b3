-- The assets whose category is inferred, with the one that their profile gives and whether it is withheld.
SELECT asset_key, categories[1] AS known_category, asset_key % 5 = 0 AS is_test
FROM (SELECT asset_key FROM snapshot_fact GROUP BY ALL HAVING count(DISTINCT snapshot_date) >= 30)
LEFT JOIN (SELECT asset_key, min(coin_id) AS coin_id FROM asset_dim GROUP BY ALL) USING (asset_key)
LEFT JOIN ${current_profiles} USING (coin_id)
