-- The asset-days that have a cap, with their position and share in the day's market.
SELECT *,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY cap DESC, asset_key) AS position,
       cap / sum(cap) OVER (PARTITION BY snapshot_date) AS share,
       count(*) OVER (PARTITION BY snapshot_date) AS assets
FROM ${daily_series}
WHERE cap IS NOT NULL
