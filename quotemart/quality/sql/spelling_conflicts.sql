SELECT coin_id, symbol, name, count(*) AS row_count, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(*) OVER (PARTITION BY coin_id) AS spellings
FROM raw_stage
WHERE coin_id IS NOT NULL
GROUP BY coin_id, symbol, name
QUALIFY spellings > 1
