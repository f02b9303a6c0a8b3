WITH quotes AS ${daily_quotes}
SELECT today.coin_id, today.snapshot_date, today.price_usd, yesterday.price_usd AS previous_price,
       CASE WHEN isfinite(today.price_usd) AND today.price_usd > 0 AND isfinite(previous_price) AND previous_price > 0
            THEN 100 * (today.price_usd - previous_price) / previous_price END AS derived_change,
       today.price_change_percentage_24h AS reported_change
FROM quotes AS today
LEFT JOIN quotes AS yesterday
  ON yesterday.coin_id = today.coin_id AND yesterday.snapshot_date = today.snapshot_date - 1
