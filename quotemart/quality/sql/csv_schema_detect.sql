WITH records AS ${csv_records},
cells AS (
    SELECT upload_id, records.record_number, generate_subscripts(records.cells, 1) AS position,
           unnest(header.cells) AS column_name, unnest(records.cells) AS text
    FROM records JOIN records AS header USING (upload_id)
    WHERE header.record_number = 0 AND len(records.cells) = len(header.cells)
)
SELECT upload_id, position, column_name, count(cell) AS filled_cells,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')) AND count(try_cast(cell AS DATE)) = count(cell)
                THEN 'date'
            ELSE 'string' END AS detected_type
FROM (SELECT *, CASE WHEN record_number > 0 THEN nullif(text, '') END AS cell FROM cells)
GROUP BY upload_id, position, column_name
