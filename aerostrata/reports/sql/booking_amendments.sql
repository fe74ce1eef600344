WITH versions AS (
    SELECT DISTINCT booking_id, booking_date, price, passenger_count, user_id, flight_id
    FROM silver_flight_booking
    WHERE booking_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY booking_id) AS versions,
        row_number() OVER (
            PARTITION BY booking_id
            ORDER BY
                booking_date NULLS FIRST,
                price NULLS FIRST,
                passenger_count NULLS FIRST,
                user_id NULLS FIRST,
                flight_id
        ) AS version
    FROM versions
)
SELECT
    booking_id,
    latest.versions,
    original.booking_date AS first_booked,
    latest.booking_date AS last_amended,
    latest.price - original.price AS price_change,
    latest.passenger_count::BIGINT - original.passenger_count AS passenger_change,
    latest.flight_id <> original.flight_id AS flight_changed
FROM numbered original
JOIN numbered latest USING (booking_id)
WHERE original.version = 1 AND latest.version = latest.versions AND latest.versions > 1
