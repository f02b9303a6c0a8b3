WITH returns AS (SELECT *, avg(log_return) OVER (PARTITION BY snapshot_date) AS market FROM ${daily_returns})
SELECT asset_key, count(*) AS observations,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(log_return, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(log_return, market) END AS alpha,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1
            THEN corr(log_return, market) ** 2 END AS r_squared
FROM returns
GROUP BY asset_key
HAVING count(*) >= 30
