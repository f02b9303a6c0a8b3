SELECT * EXCLUDE (insert_ts), false AS is_new FROM date_dim
UNION ALL
SELECT (SELECT coalesce(max(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY date), *, true
FROM ${calendar_days} ANTI JOIN date_dim USING (date)
WHERE date IN (SELECT snapshot_date FROM raw_stage)
