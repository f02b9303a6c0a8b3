-- The records of each object's latest upload with the reason for rejecting them, if any.
WITH latest AS (
    SELECT * FROM snapshot_files
    QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
records AS ${csv_records},
files AS (
    SELECT *, CASE
        WHEN upload_id NOT IN (
            SELECT upload_id FROM records
            WHERE record_number = 0 AND cells = [
                'coin_id', 'symbol', 'name', 'price_usd', 'price_change_percentage_24h', 'market_cap_usd',
                'volume_24h_usd', 'market_cap_rank', 'snapshot_date']) THEN 'bad_header'
        WHEN upload_id NOT IN (SELECT upload_id FROM records WHERE record_number = 1) THEN 'no_records'
    END AS fault
    FROM latest
)
SELECT object_name, upload_id, 0 AS record_number, fault AS reason, content AS text, NULL::VARCHAR[] AS cells
FROM files
WHERE fault IS NOT NULL
UNION ALL
SELECT object_name, upload_id, record_number, CASE
    WHEN len(cells) <> 9 THEN 'cell_count'
    WHEN cells[1] = '' OR cells[9] = '' THEN 'missing_key'
    WHEN strftime(try_cast(cells[9] AS DATE), '%Y-%m-%d') IS DISTINCT FROM cells[9] THEN 'bad_date'
    WHEN cells[8] <> '' AND NOT (regexp_full_match(cells[8], '[+-]?\d+') AND try_cast(cells[8] AS BIGINT) IS NOT NULL)
      OR NOT list_bool_and(list_transform(
             cells[4:7], lambda cell: regexp_full_match(cell, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')))
    THEN 'bad_number'
END, text, cells
FROM files JOIN records USING (upload_id)
WHERE fault IS NULL AND record_number > 0
