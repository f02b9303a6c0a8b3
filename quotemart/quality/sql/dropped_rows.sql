WITH checked AS (
    SELECT *, coin_id IN (SELECT coin_id FROM asset_dim) AS known_coin,
           snapshot_date IN (SELECT date FROM date_dim) AS known_date
    FROM raw_stage
)
SELECT snapshot_date,
       CASE WHEN coin_id IS NULL THEN 'null_coin' WHEN snapshot_date IS NULL THEN 'null_date'
            WHEN NOT known_coin AND NOT known_date THEN 'unknown_both' WHEN NOT known_coin THEN 'unknown_asset'
            WHEN NOT known_date THEN 'unknown_date' ELSE 'loadable' END AS reason,
       count(*) AS row_count, count(DISTINCT coin_id) AS coins
FROM checked
GROUP BY ALL
