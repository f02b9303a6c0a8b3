-- The asset-days that have a price.
SELECT * FROM ${daily_series} WHERE price IS NOT NULL
