WITH increments AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(loaded_at))) AS month,
           row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY fetched_at, row_id) AS newness
    FROM raw_stage
    WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
),
written AS (
    SELECT * FROM increments
    QUALIFY newness = max(newness) OVER (PARTITION BY coin_id, snapshot_date ORDER BY month)
)
SELECT coin_id, snapshot_date, row_id,
       price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank,
       count(*) OVER coin_day AS writes
FROM written
WINDOW coin_day AS (PARTITION BY coin_id, snapshot_date)
QUALIFY newness = max(newness) OVER coin_day
