SELECT
    json_extract_string(document, '$.payment_id') AS payment_id,
    json_extract_string(document, '$.payment_date') AS payment_date,
    json_extract_string(document, '$.payment_data') AS payment_data,
    batch
FROM landed_objects
WHERE feed = 'payment'
