WITH weeks AS (
    SELECT
        destination,
        (date_sub('hour', booking_date, departure_date) // 168)::INTEGER AS weeks_before,
        count(*) AS bookings,
        sum(passenger_count)::BIGINT AS passengers,
        (sum(flight_price_ils) FILTER (flight_price_ils > 0))::DOUBLE
            / sum(passenger_count) FILTER (flight_price_ils > 0) AS fare_per_passenger
    FROM gold_booking
    JOIN gold_flights USING (flight_id)
    WHERE passenger_count > 0 AND booking_date <= departure_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE (fare_per_passenger),
    sum(passengers) OVER (PARTITION BY destination ORDER BY weeks_before DESC)
        / sum(passengers) OVER (PARTITION BY destination) AS booked_share,
    fare_per_passenger
FROM weeks
