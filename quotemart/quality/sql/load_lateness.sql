WITH days AS (
    SELECT snapshot_date, count(*) AS n,
           list_sort(list(floor((epoch_us(loaded_at) - epoch_us(fetched_at)) / 1e6)::BIGINT)) AS delays,
           count(*) FILTER (make_timestamp(epoch_us(fetched_at))::DATE <> snapshot_date) AS other_day_rows
    FROM raw_stage
    WHERE snapshot_date IS NOT NULL
    GROUP BY snapshot_date
)
SELECT snapshot_date, n AS row_count, delays[(n + 1) // 2] AS median_delay, delays[(99 * n + 99) // 100] AS p99_delay,
       delays[n] AS max_delay, len(list_filter(delays, lambda delay: delay > 86400)) AS late_rows, other_day_rows
FROM days
