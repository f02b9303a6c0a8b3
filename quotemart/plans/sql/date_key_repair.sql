WITH right_keys AS (
    SELECT date AS snapshot_date, min(date_key) AS right_key FROM date_dim GROUP BY date
    UNION ALL
    SELECT snapshot_date, (SELECT coalesce(max(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY snapshot_date)
    FROM snapshot_fact ANTI JOIN date_dim ON date = snapshot_date
    GROUP BY snapshot_date
)
SELECT snapshot_date, right_key AS date_key, count(*) AS row_count,
       count(*) FILTER (snapshot_fact.date_key <> right_key) AS repaired_rows
FROM snapshot_fact JOIN right_keys USING (snapshot_date)
GROUP BY snapshot_date, right_key
