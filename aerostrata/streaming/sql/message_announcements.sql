WITH texts AS (
    SELECT *, list_transform([new_departure_date, update_time], lambda t: trim(t, e' \t\r\n\f\x0b'))
        AS times
    FROM landed_messages
)
SELECT
    topic,
    msg_time,
    msg_partition,
    msg_offset,
    md5(
        upper(regexp_replace(flight_number, '[^[:alnum:]]', '', 'g'))
            || '_' || trim(departure_date, e' \t\r\n\f\x0b')
    ) AS flight_id,
    upper(trim(status, e' \t\r\n\f\x0b')) AS status,
    try_cast(times[1] AS TIMESTAMP) AS new_departure_date,
    try_cast(times[2] AS TIMESTAMP) AS update_time
FROM texts
WHERE flight_id IS NOT NULL AND len(list_filter(times, lambda t:
    regexp_full_match(t, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
    AND year(try_cast(t AS TIMESTAMP)) > 0
)) = 2
