WITH entries AS (
    SELECT coin_id, lower(trim(unnest(categories), ' ')) AS category, generate_subscripts(categories, 1) AS place
    FROM ${current_profiles}
)
SELECT coin_id, category, dense_rank() OVER (ORDER BY category) AS category_key, min(place) AS position,
       1 / count(*) OVER (PARTITION BY coin_id) AS weight
FROM entries
WHERE category <> ''
GROUP BY coin_id, category
