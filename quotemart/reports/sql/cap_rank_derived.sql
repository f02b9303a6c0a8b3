WITH quotes AS (
    SELECT *, CASE WHEN isfinite(market_cap_usd) AND market_cap_usd > 0 THEN market_cap_usd END AS cap
    FROM ${daily_quotes}
)
SELECT coin_id, snapshot_date,
       CASE WHEN cap IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date ORDER BY cap DESC) END AS derived_rank,
       market_cap_rank AS reported_rank, try_cast(reported_rank::HUGEINT - derived_rank AS BIGINT) AS rank_gap
FROM quotes
