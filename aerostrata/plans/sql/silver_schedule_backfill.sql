SELECT DISTINCT s.* REPLACE (coalesce(b.destination, s.destination_airport) AS destination_airport)
FROM silver_flight_schedule s
LEFT JOIN (
    SELECT DISTINCT flight_id, destination, 'UNKNOWN' AS replaces
    FROM silver_flight_booking
    WHERE destination IS NOT NULL
) b ON (b.flight_id = s.flight_id AND b.replaces = s.destination_airport)
