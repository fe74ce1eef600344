WITH rated AS (
    SELECT *, (
        SELECT max(coin_value)
        FROM silver_coin_change
        WHERE currency_type = original_currency_type
            AND change_date = date_trunc('day', booking_date)
    ) AS rate
    FROM gold_booking
    WHERE original_currency_type IS DISTINCT FROM 'ILS'
)
SELECT
    original_currency_type,
    booking_date::DATE AS booking_day,
    if(original_currency_type IS NULL, 'no_currency', if(rate IS NULL, 'no_rate', 'zero_rate'))
        AS problem,
    count(*) AS bookings,
    sum(flight_price_ils)::DECIMAL(28, 2) AS value_ils
FROM rated
WHERE ifnull(rate, 0) = 0
GROUP BY ALL
