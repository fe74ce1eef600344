SELECT
    booking_number AS booking_id,
    user_number AS user_id,
    md5(upper(regexp_replace(f_n, '[^[:alnum:]]', '', 'g')) || '_' || departure_day) AS flight_id,
    upper(trim(destination, e' \t\r\n\f\x0b')) AS destination,
    CASE WHEN regexp_full_match(passenger_count, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN try_cast(passenger_count AS INTEGER) END AS passenger_count,
    CASE WHEN regexp_full_match(price, '[[:space:]]*[+-]?\d+(\.\d+)?[[:space:]]*')
        THEN try_cast(price AS DECIMAL(10, 2)) END AS price,
    booked_at AS booking_date,
    (SELECT min(currency) FROM silver_payments p WHERE p.booking_id = booking_number)
        AS currency_type
FROM screened_bookings
WHERE NOT (bad_booking OR bad_user OR bad_date)
