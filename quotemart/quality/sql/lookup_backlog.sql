WITH coins AS (
    SELECT coin_id, max(snapshot_date) AS last_quoted,
           (SELECT count(DISTINCT request_id) FROM coin_profiles WHERE coin_id = raw_stage.coin_id) AS lookups
    FROM raw_stage
    WHERE coin_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY coin_id
),
profiled AS (
    SELECT coin_id, make_timestamp(epoch_us(max(fetched_at)))::DATE AS last_profiled
    FROM ${usable_profiles}
    GROUP BY coin_id
)
SELECT *, CASE WHEN lookups = 0 THEN 'never_asked' WHEN last_profiled IS NULL THEN 'only_failures'
               WHEN last_quoted - last_profiled > 90 THEN 'outdated' END AS reason
FROM coins LEFT JOIN profiled USING (coin_id)
WHERE reason IS NOT NULL
