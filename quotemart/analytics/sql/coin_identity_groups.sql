WITH RECURSIVE spellings AS (
    SELECT DISTINCT coin_id, nullif(lower(trim(symbol, ' ')), '') AS symbol, nullif(lower(trim(name, ' ')), '') AS name
    FROM raw_stage
    WHERE coin_id IS NOT NULL
),
reach (coin_id, reached) AS (
    SELECT coin_id, coin_id FROM spellings
    UNION
    SELECT reach.coin_id, linked.coin_id
    FROM reach
    JOIN spellings AS own ON own.coin_id = reached
    JOIN spellings AS linked ON linked.symbol = own.symbol AND linked.name = own.name
)
SELECT coin_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY coin_id
