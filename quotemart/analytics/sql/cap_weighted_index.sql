WITH prices AS ${daily_prices},
baskets AS (
    SELECT * FROM prices
    WHERE cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY cap DESC, asset_key) <= 10
),
market_days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
    FROM baskets
    GROUP BY snapshot_date
),
growths AS (
    SELECT market_days.snapshot_date, count(today.price) AS members,
           coalesce(sum(held.cap * today.price / held.price) / sum(held.cap) FILTER (today.price > 0), 1) AS growth
    FROM market_days
    LEFT JOIN baskets AS held ON held.snapshot_date = day_before
    LEFT JOIN prices AS today ON today.asset_key = held.asset_key AND today.snapshot_date = market_days.snapshot_date
    GROUP BY market_days.snapshot_date
)
SELECT *, 100 * product(growth) OVER (ORDER BY snapshot_date) AS index_level FROM growths
