WITH revisions AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY insert_ts) AS revision
    FROM (SELECT DISTINCT snapshot_date, insert_ts FROM snapshot_fact)
), known AS (
    SELECT r.snapshot_date, r.revision, f.asset_key, f.market_cap_usd AS cap
    FROM revisions r
    JOIN snapshot_fact f ON f.snapshot_date = r.snapshot_date AND f.insert_ts <= r.insert_ts
    WHERE isfinite(cap) AND cap > 0
    QUALIFY row_number() OVER (
        PARTITION BY r.snapshot_date, r.revision, f.asset_key ORDER BY f.insert_ts DESC, cap DESC) = 1
), compared AS (
    SELECT *, lag(cap) OVER (PARTITION BY snapshot_date, asset_key ORDER BY revision) AS earlier_cap FROM known
)
SELECT snapshot_date, revision, insert_ts, count(cap) AS assets, count(cap) - count(earlier_cap) AS added,
       count(*) FILTER (cap <> earlier_cap) AS restated, sum(cap) AS total_cap
FROM revisions LEFT JOIN compared USING (snapshot_date, revision)
GROUP BY snapshot_date, revision, insert_ts
