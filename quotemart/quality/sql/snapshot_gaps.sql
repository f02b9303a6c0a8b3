WITH gaps AS (
    SELECT asset_key, lag(snapshot_date) OVER (PARTITION BY asset_key ORDER BY snapshot_date) + 1 AS gap_start,
           snapshot_date - 1 AS gap_end
    FROM (SELECT DISTINCT asset_key, snapshot_date FROM snapshot_fact)
    QUALIFY gap_start <= gap_end
),
runs AS (SELECT DISTINCT snapshot_date FROM snapshot_fact)
SELECT *, gap_end - gap_start + 1 AS gap_days,
       gap_days - (SELECT count(*) FROM runs WHERE snapshot_date BETWEEN gap_start AND gap_end) AS outage_days
FROM gaps
