WITH widened AS (
    SELECT snapshot_date, list_transform(
        json_extract(item, ['high_24h', 'low_24h', 'circulating_supply']),
        lambda field: CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field::DOUBLE END) AS metrics
    FROM ${listing_items}
    WHERE vs_currency = 'usd'
    UNION ALL
    SELECT snapshot_date, NULL FROM raw_stage WHERE snapshot_date IS NOT NULL
)
SELECT snapshot_date, count(*) AS row_count, count(metrics[1]) AS with_high, count(metrics[2]) AS with_low,
       count(metrics[3]) AS with_supply, max(metrics[1]) AS max_high
FROM widened
GROUP BY snapshot_date
