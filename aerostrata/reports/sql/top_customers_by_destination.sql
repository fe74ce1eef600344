SELECT
    destination,
    (row_number() OVER (PARTITION BY destination ORDER BY revenue_ils DESC, user_id))::INTEGER
        AS place,
    user_id,
    bookings,
    revenue_ils,
    revenue_ils::DOUBLE / nullif(sum(revenue_ils) OVER (PARTITION BY destination), 0)::DOUBLE
        AS revenue_share
FROM (
    SELECT destination, user_id, count(*) AS bookings,
        sum(flight_price_ils)::DECIMAL(28, 2) AS revenue_ils
    FROM gold_booking
    WHERE user_id IS NOT NULL AND destination IS NOT NULL AND flight_price_ils IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
