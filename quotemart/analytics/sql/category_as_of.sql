SELECT row_id, quote.coin_id, request_id, categories[1] AS main_category
FROM raw_stage AS quote
LEFT JOIN ${usable_profiles} AS lookup ON lookup.coin_id = quote.coin_id AND lookup.fetched_at <= quote.fetched_at
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY lookup.fetched_at DESC, request_id DESC) = 1
