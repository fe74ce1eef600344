WITH texts AS (
    SELECT
        flight_number,
        trim(departure_date, e' \t\r\n\f\x0b') AS day_text,
        trim(status, e' \t\r\n\f\x0b') AS status,
        list_transform([new_departure_date, update_time], lambda t: trim(t, e' \t\r\n\f\x0b'))
            AS times
    FROM raw_updates
    WHERE flight_number IS NOT NULL AND departure_date IS NOT NULL
)
SELECT
    md5(upper(regexp_replace(flight_number, '[^[:alnum:]]', '', 'g')) || '_' || day_text)
        AS flight_id,
    upper(status) AS status,
    try_cast(times[1] AS TIMESTAMP) AS new_departure_date,
    try_cast(times[2] AS TIMESTAMP) AS update_time
FROM texts
WHERE len(list_filter(times, lambda t:
    regexp_full_match(t, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
    AND year(try_cast(t AS TIMESTAMP)) > 0
)) = 2
