-- The assets listed on each scoring date, and whether they were gone a month later.
WITH dates AS (SELECT max(snapshot_date) - unnest([30, 60, 90]) AS scoring_date FROM snapshot_fact)
SELECT scoring_date, asset_key, NOT bool_or(snapshot_date - scoring_date >= 24) AS vanished
FROM dates JOIN snapshot_fact ON snapshot_date - scoring_date BETWEEN -6 AND 30
GROUP BY ALL
HAVING bool_or(snapshot_date <= scoring_date)
