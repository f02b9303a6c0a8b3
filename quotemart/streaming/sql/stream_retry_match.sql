SELECT DISTINCT payload_id, run_date, vs_currency, page, (
    SELECT retry.payload_id
    FROM market_payloads AS retry
    WHERE retry.http_status < 400
      AND (retry.run_date, retry.vs_currency, retry.page) = (failed.run_date, failed.vs_currency, failed.page)
      AND retry.fetched_at > failed.fetched_at AND retry.fetched_at <= failed.fetched_at + INTERVAL 10 MINUTE
    ORDER BY retry.fetched_at, retry.payload_id
    LIMIT 1
) AS retry_payload_id
FROM market_payloads AS failed
WHERE http_status IS NULL OR http_status >= 400
