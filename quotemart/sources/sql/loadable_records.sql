-- The records of each object's latest upload that can be loaded, typed.
SELECT cells[1] AS coin_id, nullif(cells[2], '') AS symbol, nullif(cells[3], '') AS name,
       try_cast(cells[4] AS DOUBLE) AS price_usd, try_cast(cells[5] AS DOUBLE) AS price_change_percentage_24h,
       try_cast(cells[6] AS DOUBLE) AS market_cap_usd, try_cast(cells[7] AS DOUBLE) AS volume_24h_usd,
       try_cast(cells[8] AS BIGINT) AS market_cap_rank, try_cast(cells[9] AS DATE) AS snapshot_date
FROM ${checked_records}
WHERE reason IS NULL
