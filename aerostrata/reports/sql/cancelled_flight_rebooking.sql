WITH offers AS (
    SELECT DISTINCT ON (c.flight_id)
        c.flight_id, n.flight_id AS next_flight_id, n.departure_date AS next_departure_date
    FROM gold_flights c
    LEFT JOIN (
        SELECT *
        FROM gold_flights
        WHERE status IS DISTINCT FROM 'CANCELLED'
            AND departure_airport NOT IN ('', 'UNKNOWN')
            AND destination_airport NOT IN ('', 'UNKNOWN')
    ) n
        ON n.departure_airport = c.departure_airport
        AND n.destination_airport = c.destination_airport
        AND n.departure_date > c.departure_date
    WHERE c.status = 'CANCELLED'
    ORDER BY n.departure_date, n.flight_id
)
SELECT
    booking_id,
    flight_id,
    passenger_count,
    EXISTS (SELECT 1 FROM silver_payments WHERE booking_id = b.booking_id AND amount < 0)
        AS refunded,
    next_flight_id,
    next_departure_date
FROM gold_booking b
JOIN offers USING (flight_id)
