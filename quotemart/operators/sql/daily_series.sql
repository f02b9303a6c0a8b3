-- Per asset and date, each measure's finite positive value that was inserted last.
SELECT asset_key, snapshot_date,
       max(amount) FILTER (measure = 'price_usd') AS price,
       max(amount) FILTER (measure = 'market_cap_usd') AS cap,
       max(amount) FILTER (measure = 'volume_24h_usd') AS volume
FROM (
    SELECT *
    FROM snapshot_fact UNPIVOT (amount FOR measure IN (price_usd, market_cap_usd, volume_24h_usd))
    WHERE isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY asset_key, snapshot_date, measure ORDER BY insert_ts DESC, amount DESC) = 1
)
GROUP BY asset_key, snapshot_date
