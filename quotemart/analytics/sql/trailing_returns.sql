WITH prices AS ${daily_prices}
SELECT today.asset_key, today.snapshot_date,
       (today.price - base_7.price) / base_7.price AS return_7d,
       (today.price - base_30.price) / base_30.price AS return_30d,
       (today.price - base_90.price) / base_90.price AS return_90d
FROM prices AS today
ASOF LEFT JOIN prices AS base_7
  ON base_7.asset_key = today.asset_key AND base_7.snapshot_date <= today.snapshot_date - 7
ASOF LEFT JOIN prices AS base_30
  ON base_30.asset_key = today.asset_key AND base_30.snapshot_date <= today.snapshot_date - 30
ASOF LEFT JOIN prices AS base_90
  ON base_90.asset_key = today.asset_key AND base_90.snapshot_date <= today.snapshot_date - 90
