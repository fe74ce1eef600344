SELECT flight_id, departure_airport AS origin, destination_airport AS destination, departure_date
FROM gold_flights
WHERE origin <> destination AND origin NOT IN ('', 'UNKNOWN') AND destination NOT IN ('', 'UNKNOWN')
