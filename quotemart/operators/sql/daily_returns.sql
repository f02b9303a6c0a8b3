-- Log returns between consecutive calendar days, without bad ticks.
WITH prices AS ${daily_prices}
SELECT today.asset_key, today.snapshot_date, ln(today.price / yesterday.price) AS log_return
FROM prices AS today
JOIN prices AS yesterday
  ON yesterday.asset_key = today.asset_key AND yesterday.snapshot_date = today.snapshot_date - 1
WHERE log_return BETWEEN -1 AND 1
