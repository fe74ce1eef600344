WITH plans AS (
    SELECT DISTINCT ON (flight_id)
        flight_id, flight_number, departure_date, departure_airport, destination_airport,
            airline_name
    FROM silver_flight_schedule
    ORDER BY departure_date DESC, departure_airport, destination_airport, airline_name
), figures AS (
    SELECT DISTINCT ON (flight_id) * EXCLUDE (flight_number, departure_timestamp)
    FROM silver_flights
    ORDER BY
        fuel_consumption DESC NULLS LAST,
        fuel_price_per_liter DESC NULLS LAST,
        crew_members DESC NULLS LAST
), statuses AS (
    SELECT flight_id, status, update_time, new_departure_date FROM newest_announcements
)
SELECT * FROM plans LEFT JOIN figures USING (flight_id) LEFT JOIN statuses USING (flight_id)
