SELECT
    (3 - grouping(airline_name) - grouping(destination) - grouping(booking_month))::INTEGER
        AS depth,
    airline_name,
    destination,
    booking_month,
    count(*) AS bookings,
    sum(passenger_count)::BIGINT AS passengers,
    sum(flight_price_ils)::DECIMAL(28, 2) AS revenue_ils
FROM (SELECT *, date_trunc('month', booking_date)::DATE AS booking_month FROM gold_booking)
LEFT JOIN gold_flights USING (flight_id)
GROUP BY ROLLUP (airline_name, destination, booking_month)
