-- What the market panel shows for each date, and what the category panel adds up to.
SELECT snapshot_date, count(*) AS assets, sum(cap) AS total_cap, sum(volume) AS total_volume
FROM ${daily_series}
GROUP BY ALL
