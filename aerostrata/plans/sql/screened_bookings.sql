WITH texts AS (
    SELECT
        *,
        trim(d_d, e' \t\r\n\f\x0b') AS day_text,
        trim(booking_date, e' \t\r\n\f\x0b') AS time_text
    FROM raw_flight_booking
    WHERE f_n IS NOT NULL
)
SELECT
    *,
    if(
        day_text[3] = '-',
        array_to_string(list_reverse(string_split(day_text, '-')), '-'),
        replace(day_text, '/', '-')
    ) AS departure_day,
    try_cast(regexp_replace(booking_id, '\D', '', 'g') AS BIGINT) AS booking_number,
    try_cast(regexp_replace(user_id, '\D', '', 'g') AS BIGINT) AS user_number,
    CASE WHEN regexp_full_match(
        time_text, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
    ) AND time_text NOT LIKE '0000%' THEN try_cast(time_text AS TIMESTAMP) END AS booked_at,
    booking_id IS NOT NULL AND booking_number IS NULL AS bad_booking,
    user_id IS NOT NULL AND user_number IS NULL AS bad_user,
    booking_date IS NOT NULL AND booked_at IS NULL AS bad_date
FROM texts
WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}|\d{4}/\d\d/\d\d')
