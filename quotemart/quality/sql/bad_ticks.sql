WITH prices AS ${daily_prices}
SELECT tick.asset_key, tick.snapshot_date, tick.price AS price_usd, median(nearby.price) AS local_median,
       tick.price / local_median AS ratio
FROM prices AS tick JOIN prices AS nearby USING (asset_key)
WHERE abs(nearby.snapshot_date - tick.snapshot_date) BETWEEN 1 AND 3
GROUP BY tick.asset_key, tick.snapshot_date, tick.price
HAVING count(*) >= 3 AND (ratio > 5 OR ratio < 0.2)
