WITH quotes AS (
    SELECT * FROM ${listing_items}
    WHERE coin_id IS NOT NULL AND price_usd > 0
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, snapshot_date, vs_currency ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
),
rates AS (
    SELECT snapshot_date, quotes.vs_currency, median(quotes.price_usd / dollars.price_usd) AS rate
    FROM quotes JOIN quotes AS dollars USING (coin_id, snapshot_date)
    WHERE dollars.vs_currency = 'usd'
    GROUP BY ALL
)
SELECT coin_id, snapshot_date, vs_currency AS source_currency, price_usd / rate AS price_usd,
       market_cap_usd / rate AS market_cap_usd, volume_24h_usd / rate AS volume_24h_usd
FROM quotes JOIN rates USING (snapshot_date, vs_currency)
QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY vs_currency <> 'usd', vs_currency) = 1
