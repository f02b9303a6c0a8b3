-- The log volumes of the last four weeks, each beside that of the day before.
WITH volumes AS (SELECT * FROM ${daily_series} WHERE volume IS NOT NULL)
SELECT asset_key, today.snapshot_date, ln(today.volume) AS actual, ln(yesterday.volume) AS previous
FROM volumes AS today JOIN volumes AS yesterday USING (asset_key)
WHERE yesterday.snapshot_date = today.snapshot_date - 1
  AND today.snapshot_date > (SELECT max(snapshot_date) - 28 FROM volumes)
