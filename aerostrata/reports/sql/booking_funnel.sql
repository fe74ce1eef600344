SELECT *, no_shows / nullif(due, 0) AS no_show_rate
FROM (
    SELECT
        airline_name,
        date_trunc('month', departure_date)::DATE AS departure_month,
        count(*) AS bookings,
        count(*) FILTER (num_of_payments > 0) AS paid,
        count(check_in_date) AS checked_in,
        count(check_in_date) FILTER (num_of_payments > 0) AS paid_and_checked_in,
        count(*) FILTER (status IS DISTINCT FROM 'CANCELLED') AS due,
        count(*) FILTER (status IS DISTINCT FROM 'CANCELLED' AND check_in_date IS NULL) AS no_shows
    FROM gold_booking
    LEFT JOIN gold_flights USING (flight_id)
    GROUP BY ALL
)
