WITH measures AS (
    SELECT snapshot_date, measure, amount, CASE WHEN isfinite(amount) THEN amount END AS finite
    FROM (SELECT * REPLACE (market_cap_rank::DOUBLE AS market_cap_rank) FROM raw_stage)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank))
    WHERE snapshot_date IS NOT NULL
)
SELECT snapshot_date, measure, count(*) AS row_count, count(*) - count(amount) AS null_count,
       count(amount) - count(finite) AS non_finite_count, count(*) FILTER (finite = 0) AS zero_count,
       count(*) FILTER (finite < 0) AS negative_count, count(DISTINCT finite) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value
FROM measures
GROUP BY snapshot_date, measure
