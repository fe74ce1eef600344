SELECT DISTINCT ON (booking_id) *
FROM silver_flight_booking
WHERE booking_id IS NOT NULL
ORDER BY
    booking_date DESC NULLS LAST,
    price DESC NULLS LAST,
    passenger_count DESC NULLS LAST,
    user_id DESC NULLS LAST,
    flight_id DESC
