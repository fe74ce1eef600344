SELECT DISTINCT ON (booking_id) *, 1 AS rn
FROM raw_flight_booking
ORDER BY
    batch DESC NULLS LAST,
    booking_date DESC NULLS LAST,
    price DESC NULLS LAST,
    passenger_count DESC NULLS LAST,
    user_id DESC NULLS LAST,
    f_n DESC NULLS LAST,
    d_d DESC NULLS LAST,
    destination DESC NULLS LAST,
    row_date DESC NULLS LAST
