SELECT snapshot_date, assets, min(asset_key) FILTER (position = 1) AS leader_key,
       sum(share) FILTER (position = 1) AS leader_share, sum(share) FILTER (position <= 10) AS top10_share,
       sum(share * share) AS hhi, sum((2 * place - assets - 1) * share / assets) AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY share) AS place FROM ${daily_caps})
GROUP BY snapshot_date, assets
