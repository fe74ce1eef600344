WITH aircraft AS (
    SELECT flight_id, max(nullif(try_cast(total_seats AS INTEGER), 0)) FILTER (
        regexp_full_match(total_seats, '[[:space:]]*\+?\d+[[:space:]]*')
    ) AS declared_seats
    FROM screened_flights
    WHERE flight_id IS NOT NULL
    GROUP BY ALL
), loads AS (
    SELECT flight_id, declared_seats, ifnull(sum(passenger_count), 0)::BIGINT AS passengers
    FROM aircraft
    LEFT JOIN gold_booking USING (flight_id)
    GROUP BY ALL
)
SELECT *, passengers / declared_seats AS load_factor, passengers > declared_seats AS overbooked
FROM loads
