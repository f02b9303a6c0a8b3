WITH moves AS (
    SELECT *, price - lag(price) OVER (PARTITION BY asset_key ORDER BY snapshot_date) AS move FROM ${daily_prices}
),
histories AS (
    SELECT asset_key, snapshot_date, list(price) OVER so_far AS prices,
           list(greatest(move, 0)) FILTER (move IS NOT NULL) OVER so_far AS gains,
           list(greatest(-move, 0)) FILTER (move IS NOT NULL) OVER so_far AS losses
    FROM moves
    WINDOW so_far AS (PARTITION BY asset_key ORDER BY snapshot_date)
),
smoothed AS (
    SELECT asset_key, snapshot_date,
           list_reduce(prices, lambda level, next: 2 / 13 * next + 11 / 13 * level) AS ema_12,
           list_reduce(prices, lambda level, next: 2 / 27 * next + 25 / 27 * level) AS ema_26,
           list_reduce(gains, lambda level, next: next / 14 + 13 / 14 * level) AS gain,
           list_reduce(losses, lambda level, next: next / 14 + 13 / 14 * level) AS loss
    FROM histories
)
SELECT asset_key, snapshot_date, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM smoothed
