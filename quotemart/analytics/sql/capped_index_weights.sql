-- Raise each day's factor until the weights that stay below the limit make up what the others leave.
WITH RECURSIVE caps AS ${daily_caps},
factors (snapshot_date, step, factor) AS (
    SELECT DISTINCT snapshot_date, 0, 1::DOUBLE FROM caps
    UNION ALL
    SELECT snapshot_date, step + 1,
           (1 - 0.1 * count(*) FILTER (factor * share > 0.1)) / sum(share) FILTER (factor * share <= 0.1)
    FROM factors JOIN caps USING (snapshot_date)
    WHERE step < 10
    GROUP BY snapshot_date, step
)
SELECT snapshot_date, asset_key, share AS raw_share,
       CASE WHEN assets > 10 THEN least(0.1, factor * share) ELSE 1 / assets END AS weight
FROM caps JOIN factors USING (snapshot_date)
WHERE step = 10
