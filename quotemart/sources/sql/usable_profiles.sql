-- Each successful lookup with an object for a body; a category that is no string is null.
SELECT request_id, coin_id, fetched_at, profile,
       CASE WHEN json_type(profile, 'categories') = 'ARRAY' THEN list_transform(
           json_extract(profile, '$.categories[*]'),
           lambda entry: CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END) END AS categories
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS profile FROM coin_profiles WHERE http_status < 400)
WHERE json_type(profile) = 'OBJECT'
