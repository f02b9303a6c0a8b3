WITH days AS ${daily_series}
SELECT today.snapshot_date, count(today.price) AS priced_assets, sum(today.cap) AS total_cap,
       sum(today.volume) AS total_volume, count(*) FILTER (today.price > yesterday.price) AS advancers,
       count(*) FILTER (today.price < yesterday.price) AS decliners
FROM days AS today
LEFT JOIN days AS yesterday
  ON yesterday.asset_key = today.asset_key AND yesterday.snapshot_date = today.snapshot_date - 1
GROUP BY today.snapshot_date
