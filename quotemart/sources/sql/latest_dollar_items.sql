-- The dollar item fetched last for each coin and run date.
SELECT *
FROM ${listing_items}
WHERE vs_currency = 'usd' AND coin_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY coin_id, snapshot_date ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
