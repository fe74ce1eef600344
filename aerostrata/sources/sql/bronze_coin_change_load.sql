SELECT
    json_extract_string(document, '$.date_used') AS date_used,
    try_cast(json_extract(document, '$.ILS_to_USD')::VARCHAR AS DOUBLE) AS ils_to_usd,
    try_cast(json_extract(document, '$.ILS_to_EUR')::VARCHAR AS DOUBLE) AS ils_to_eur
FROM landed_objects
WHERE feed = 'coin_change'
