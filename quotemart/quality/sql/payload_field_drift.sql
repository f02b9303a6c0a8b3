WITH items AS (SELECT snapshot_date AS run_date, item FROM ${listing_items}),
fields AS (
    SELECT field, min(run_date) AS first_seen
    FROM (SELECT run_date, unnest(json_keys(item)) AS field FROM items)
    GROUP BY field
),
checks AS (SELECT run_date, item, unnest((SELECT list(field) FROM fields)) AS field FROM items)
SELECT run_date, field,
       CASE coalesce(json_type(item, '/' || field), 'absent')
           WHEN 'absent' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
       END AS json_type,
       count(*) AS item_count, first_seen
FROM checks JOIN fields USING (field)
GROUP BY ALL
