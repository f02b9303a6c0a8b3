WITH hops AS (
    SELECT snapshot_date, 1 AS hop FROM ${listing_items} WHERE vs_currency = 'usd' AND coin_id <> ''
    UNION ALL
    SELECT try_cast(cells[9] AS DATE), 2 FROM ${checked_records} WHERE reason IS NULL
    UNION ALL
    SELECT snapshot_date, 3 FROM raw_stage WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
    UNION ALL
    SELECT snapshot_date, 4 FROM snapshot_fact
)
SELECT snapshot_date, count(*) FILTER (hop = 1) AS listing_rows, count(*) FILTER (hop = 2) AS file_rows,
       count(*) FILTER (hop = 3) AS stage_rows, count(*) FILTER (hop = 4) AS fact_rows,
       ['listing', 'file', 'stage', 'fact'][max(hop)] AS reached
FROM hops
GROUP BY snapshot_date
