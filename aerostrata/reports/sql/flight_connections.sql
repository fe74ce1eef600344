SELECT
    a.flight_id,
    count(b.flight_id) AS onward_flights,
    count(DISTINCT b.destination) AS onward_destinations,
    min(b.departure_date) AS first_onward_departure
FROM flight_legs a
LEFT JOIN flight_legs b
    ON b.origin = a.destination
    AND b.destination <> a.origin
    AND b.departure_date BETWEEN a.departure_date + INTERVAL 3 HOUR
        AND a.departure_date + INTERVAL 24 HOUR
GROUP BY ALL
