WITH texts AS (
    SELECT
        upper(regexp_replace(flight_number, '[^[:alnum:]]', '', 'g'))
            || '_' || trim(departure_date, e' \t\r\n\f\x0b') AS flight,
        id,
        trim(check_in_date, e' \t\r\n\f\x0b') AS day_text,
        trim(check_in_time, e' \t\r\n\f\x0b') AS clock
    FROM raw_check_in
), parsed AS (
    SELECT
        flight,
        id,
        CASE
            WHEN regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]\d')
                THEN try_strptime(day_text || ' ' || clock, '%Y-%m-%d %H:%M')
            WHEN regexp_full_match(clock, '(0?[1-9]|1[0-2]):[0-5]\d [AP]M')
                THEN try_strptime(day_text || ' ' || clock, '%Y-%m-%d %I:%M %p')
        END AS check_in_date
    FROM texts
    WHERE regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?')
)
SELECT md5(flight) AS flight_id, id AS booking_id, check_in_date
FROM parsed
WHERE flight IS NOT NULL AND year(check_in_date) > 0
