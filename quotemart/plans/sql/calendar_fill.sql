WITH days AS (
    SELECT days.*, (SELECT min(date_key) FROM date_dim WHERE date = days.date) AS known_key
    FROM ${calendar_days} AS days
)
SELECT date,
       coalesce(known_key, (SELECT coalesce(max(date_key), 0) FROM date_dim)
                           + row_number() OVER (PARTITION BY known_key IS NULL ORDER BY date)) AS date_key,
       year, quarter, month, day, day_of_week, week, is_weekend, known_key IS NULL AS is_new,
       (SELECT count(*) FROM raw_stage WHERE snapshot_date = days.date) AS stage_rows
FROM days
