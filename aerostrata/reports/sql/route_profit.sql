WITH flights AS (
    SELECT
        *,
        (SELECT ifnull(sum(flight_price_ils), 0) FROM gold_booking WHERE flight_id = f.flight_id)
            AS revenue,
        fuel_consumption * fuel_price_per_liter::DECIMAL(20, 4) AS fuel_cost
    FROM gold_flights f
)
SELECT
    departure_airport,
    destination_airport,
    count(*) AS flights,
    count(fuel_cost) AS costed_flights,
    sum(revenue)::DECIMAL(28, 2) AS revenue_ils,
    sum(fuel_cost)::DECIMAL(32, 4) AS fuel_cost_ils,
    sum(revenue::DECIMAL(32, 4) - fuel_cost)::DECIMAL(32, 4) AS margin_ils
FROM flights
GROUP BY ALL
