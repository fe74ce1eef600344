WITH texts AS (
    SELECT *, trim(check_in_date, e' \t\r\n\f\x0b') || '|' || trim(check_in_time, e' \t\r\n\f\x0b')
        AS moment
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
    id AS booking_id,
    try_strptime(moment, ['%Y-%m-%d|%H:%M', '%Y-%m-%d|%I:%M %p']) AS checked_in
FROM texts
WHERE flight_id IS NOT NULL AND year(checked_in) > 0 AND regexp_full_match(
    moment, '\d{4}-\d\d?-\d\d?\|(([01]?\d|2[0-3]):[0-5]\d|(0?[1-9]|1[0-2]):[0-5]\d [AP]M)'
)
