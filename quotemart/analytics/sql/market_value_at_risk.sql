WITH caps AS ${daily_caps}, returns AS ${daily_returns}, losses AS (
    SELECT caps.snapshot_date, scenario, sum(share * (1 - exp(coalesce(log_return, 0)))) AS loss
    FROM caps
    JOIN (SELECT DISTINCT snapshot_date AS scenario FROM returns)
      ON scenario BETWEEN caps.snapshot_date - 364 AND caps.snapshot_date + 1
    LEFT JOIN returns ON returns.asset_key = caps.asset_key AND returns.snapshot_date = scenario
    GROUP BY ALL
), replays AS (
    SELECT snapshot_date, list(loss ORDER BY loss DESC) FILTER (scenario <= snapshot_date) AS past,
           max(loss) FILTER (scenario > snapshot_date) AS next_loss
    FROM losses
    GROUP BY ALL
)
SELECT snapshot_date, len(past) AS scenarios, past[(scenarios + 19) // 20] AS value_at_risk,
       list_avg(past[:(scenarios + 19) // 20]) AS expected_shortfall, next_loss
FROM replays
WHERE scenarios >= 100
