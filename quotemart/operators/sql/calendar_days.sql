-- Every day of the years that the date dimension and the stage span, with its calendar attributes.
WITH seen AS (SELECT date FROM date_dim UNION SELECT snapshot_date FROM raw_stage),
days AS (
    SELECT unnest(generate_series(
        make_date(year(min(date)), 1, 1), make_date(year(max(date)), 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM seen
)
SELECT date, year(date) AS year, quarter(date) AS quarter, month(date) AS month, day(date) AS day,
       dayofweek(date) + 1 AS day_of_week, strftime(date, '%U')::BIGINT AS week,
       dayname(date) IN ('Saturday', 'Sunday') AS is_weekend
FROM days
