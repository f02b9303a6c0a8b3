SELECT object_name, try_cast(cells[9] AS DATE) AS snapshot_date, upload_id, count(*) AS row_count,
       sum(try_cast(cells[6] AS DOUBLE)) AS total_cap
FROM ${checked_records}
WHERE reason IS NULL
GROUP BY ALL
