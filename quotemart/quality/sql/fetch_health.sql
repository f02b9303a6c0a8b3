WITH responses AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
                   WHEN items IS NULL THEN 'malformed' WHEN len(items) = 0 THEN 'empty' ELSE 'good' END AS outcome
    FROM ${listing_responses}
)
SELECT run_date, vs_currency,
       count(*) FILTER (outcome = 'timeout') AS timeouts, count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'malformed') AS malformed, count(*) FILTER (outcome = 'empty') AS empty,
       count(*) FILTER (outcome = 'good') AS good, coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       count(DISTINCT page) AS pages, pages - count(DISTINCT page) FILTER (outcome = 'good') AS pages_lost
FROM responses
GROUP BY run_date, vs_currency
