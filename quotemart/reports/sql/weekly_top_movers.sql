WITH moves AS (
    SELECT snapshot_date - dayofweek(snapshot_date)::INT AS week_start, asset_key,
           last(price ORDER BY snapshot_date) / first(price ORDER BY snapshot_date) AS growth
    FROM ${daily_prices}
    GROUP BY week_start, asset_key
    HAVING count(*) >= 2
),
sides (week_start, side, position, asset_key, growth) AS (
    SELECT week_start, 'gainer', row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, asset_key),
           asset_key, growth
    FROM moves WHERE growth > 1
    UNION ALL
    SELECT week_start, 'loser', row_number() OVER (PARTITION BY week_start ORDER BY growth, asset_key),
           asset_key, growth
    FROM moves WHERE growth < 1
)
SELECT * FROM sides WHERE position <= 10
