WITH tasks (step, task) AS (
    VALUES (1, 'fetch_and_upload'), (2, 'load_raw_stage'), (3, 'upsert_dimensions'), (4, 'load_fact_table')
), days AS (
    SELECT snapshot_date AS run_date, row_number() OVER (ORDER BY snapshot_date) AS age,
           count(*) AS coins, count(*) FILTER (snapshot_date = first_date) AS new_coins
    FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY coin_id) AS first_date FROM ${latest_dollar_items})
    GROUP BY snapshot_date
)
SELECT run_date, task,
       CASE WHEN coins > 0 THEN 'success' WHEN step = 1 THEN 'failed' ELSE 'upstream_failed' END AS state,
       CASE WHEN state = 'failed' OR age = step THEN 2 WHEN state = 'success' THEN 1 ELSE 0 END::BIGINT AS attempts,
       coalesce(CASE WHEN step = 3 THEN 1 + new_coins ELSE coins END, 0) AS stored_rows
FROM (SELECT DISTINCT run_date FROM market_payloads) LEFT JOIN days USING (run_date), tasks
