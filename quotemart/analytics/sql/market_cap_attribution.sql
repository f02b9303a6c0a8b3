WITH listed AS (
    SELECT asset_key, snapshot_date, price_usd AS price, market_cap_usd AS cap
    FROM snapshot_fact
    WHERE isfinite(price) AND price > 0 AND isfinite(cap) AND cap > 0
    QUALIFY row_number() OVER (PARTITION BY asset_key, snapshot_date ORDER BY insert_ts DESC, price DESC, cap DESC) = 1
), steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM listed)
    QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT steps.*, asset_key, price, cap FROM steps JOIN listed ON listed.snapshot_date = previous_date
), later AS (
    SELECT * FROM steps JOIN listed USING (snapshot_date)
)
SELECT snapshot_date, previous_date,
       count(earlier.cap + later.cap) AS stayers,
       count(*) FILTER (later.cap IS NULL) AS exits,
       count(*) FILTER (earlier.cap IS NULL) AS entries,
       sum(earlier.cap) AS opening_cap,
       coalesce(sum(earlier.cap) FILTER (later.cap IS NOT NULL), 0) AS after_exits,
       coalesce(sum(earlier.cap * (later.price / earlier.price)), 0) AS after_prices,
       coalesce(sum(later.cap) FILTER (earlier.cap IS NOT NULL), 0) AS after_supply,
       sum(later.cap) AS closing_cap
FROM earlier FULL JOIN later USING (snapshot_date, previous_date, asset_key)
GROUP BY ALL
