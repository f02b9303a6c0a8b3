-- The cells of every record of every upload; the header is record 0.
WITH files AS (
    SELECT upload_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records FROM snapshot_files
),
records AS (SELECT upload_id, unnest(records) AS text, generate_subscripts(records, 1) - 1 AS number FROM files)
SELECT upload_id, number AS record_number, text,
       list_transform(
           regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1),
           lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
FROM records
