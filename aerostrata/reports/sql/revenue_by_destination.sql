SELECT
    *,
    (row_number() OVER (ORDER BY revenue DESC NULLS LAST, destination NULLS LAST))::INTEGER
        AS revenue_rank
FROM (SELECT destination, sum(flight_price_ils)::DECIMAL(28, 2) AS revenue
    FROM gold_booking GROUP BY ALL)
