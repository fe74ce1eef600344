SELECT
    flight_id,
    code AS flight_number,
    departure_day::TIMESTAMP AS departure_timestamp,
    (
        SELECT ifnull(sum(passenger_count), 0)::BIGINT
        FROM silver_flight_booking b
        WHERE b.flight_id = f.flight_id
    ) AS total_seats,
    CASE WHEN regexp_full_match(fuel_consumption, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN try_cast(fuel_consumption AS INTEGER) END AS fuel_consumption,
    CASE WHEN regexp_full_match(fuel_price_per_liter, '[[:space:]]*[+-]?\d+(\.\d+)?[[:space:]]*')
        THEN try_cast(fuel_price_per_liter AS DECIMAL(10, 4)) END AS fuel_price_per_liter,
    CASE WHEN regexp_full_match(crew_members, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN try_cast(crew_members AS INTEGER) END AS crew_members
FROM screened_flights f
WHERE NOT bad_day
