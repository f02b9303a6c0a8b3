WITH returns AS ${daily_returns},
leaders AS (SELECT asset_key FROM ${daily_caps} GROUP BY asset_key ORDER BY max(cap) DESC, asset_key LIMIT 10)
SELECT leader.asset_key AS leader_key, other.asset_key, count(*) AS shared_days,
       CASE WHEN count(DISTINCT leader.log_return) > 1 AND count(DISTINCT other.log_return) > 1
            THEN corr(leader.log_return, other.log_return) END AS correlation
FROM returns AS leader JOIN returns AS other USING (snapshot_date)
WHERE leader.asset_key IN (FROM leaders) AND other.asset_key <> leader.asset_key
GROUP BY leader.asset_key, other.asset_key
HAVING count(*) >= 30
