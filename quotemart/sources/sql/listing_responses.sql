-- Each response once, with its items if it succeeded and its body is an array of objects.
SELECT * REPLACE (
    CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0 THEN items END
    AS items)
FROM (
    SELECT DISTINCT *,
           CASE WHEN http_status < 400 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
                THEN json_extract(try_cast(body AS JSON), '$[*]') END AS items
    FROM market_payloads
)
