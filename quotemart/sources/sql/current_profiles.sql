-- Each coin's latest usable lookup.
SELECT *
FROM ${usable_profiles}
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, request_id DESC) = 1
