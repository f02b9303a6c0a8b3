-- One typed row per item of the usable listings; a mistyped field is null.
WITH items AS (
    SELECT payload_id, vs_currency, fetched_at, run_date,
           unnest(items) AS item, generate_subscripts(items, 1) AS position,
           ['BIGINT', 'UBIGINT'] AS integers, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM ${listing_responses}
)
SELECT payload_id, position, vs_currency, fetched_at, item,
       CASE WHEN json_type(item, 'id') = 'VARCHAR' THEN item ->> 'id' END AS coin_id,
       CASE WHEN json_type(item, 'symbol') = 'VARCHAR' THEN item ->> 'symbol' END AS symbol,
       CASE WHEN json_type(item, 'name') = 'VARCHAR' THEN item ->> 'name' END AS name,
       CASE WHEN json_type(item, 'current_price') IN numbers
            THEN (item ->> 'current_price')::DOUBLE END AS price_usd,
       CASE WHEN json_type(item, 'price_change_percentage_24h') IN numbers
            THEN (item ->> 'price_change_percentage_24h')::DOUBLE END AS price_change_percentage_24h,
       CASE WHEN json_type(item, 'market_cap') IN numbers
            THEN (item ->> 'market_cap')::DOUBLE END AS market_cap_usd,
       CASE WHEN json_type(item, 'total_volume') IN numbers
            THEN (item ->> 'total_volume')::DOUBLE END AS volume_24h_usd,
       CASE WHEN json_type(item, 'market_cap_rank') IN integers
            THEN try_cast(item ->> 'market_cap_rank' AS BIGINT) END AS market_cap_rank,
       run_date AS snapshot_date
FROM items
