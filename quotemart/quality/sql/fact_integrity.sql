WITH checked AS (
    SELECT *, asset_key IN (SELECT asset_key FROM asset_dim) AS known_asset,
           date_key IN (SELECT date_key FROM date_dim) AS known_date,
           EXISTS (FROM date_dim WHERE date_key = fact.date_key AND date = fact.snapshot_date) AS right_date
    FROM snapshot_fact AS fact
)
SELECT snapshot_date, count(*) AS row_count, count(*) FILTER (NOT known_asset) AS orphan_assets,
       count(*) FILTER (NOT known_date) AS orphan_dates,
       count(*) FILTER (known_date AND NOT right_date) AS wrong_dates,
       count(*) - count(DISTINCT asset_key) AS surplus_rows
FROM checked
GROUP BY snapshot_date
