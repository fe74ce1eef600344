WITH enriched AS (
    SELECT
        *,
        (SELECT min(check_in_date) FROM numbered_check_ins WHERE booking_id = b.booking_id)
            AS checked_in,
        (SELECT count(*) FROM silver_payments WHERE booking_id = b.booking_id) AS payments,
        (
            SELECT ifnull(max(coin_value), 1)
            FROM silver_coin_change
            WHERE currency_type = b.currency_type
                AND change_date = date_trunc('day', b.booking_date)
        ) AS rate
    FROM current_bookings b
)
SELECT
    booking_id,
    user_id,
    flight_id,
    passenger_count,
    currency_type AS original_currency_type,
    booking_date,
    checked_in AS check_in_date,
    (price::DECIMAL(20, 2) * rate)::DECIMAL(18, 2) AS flight_price_ils,
    payments AS num_of_payments,
    date_sub('minute', checked_in, departure_date) AS checkin_to_departure_minutes,
    date_sub('hour', booking_date, checked_in) AS from_booking_to_check_in_hours,
    destination_airport AS destination
FROM enriched
LEFT JOIN gold_flights USING (flight_id)
