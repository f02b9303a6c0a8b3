WITH runs AS (
    SELECT date_trunc('month', loaded_at) AS month, max(loaded_at)::DATE AS run_date FROM raw_stage GROUP BY month
)
SELECT *, (
    SELECT min(run_date) FROM runs WHERE month >= date_trunc('month', loaded_at) AND run_date > snapshot_date + 3
) AS archived_on
FROM raw_stage
