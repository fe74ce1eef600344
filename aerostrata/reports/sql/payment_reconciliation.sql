WITH received AS (
    SELECT
        booking_id,
        currency_type,
        price,
        ifnull(sum(amount) FILTER (currency = currency_type), 0)::DECIMAL(20, 2) AS paid,
        count(amount) AS payments,
        count(amount) FILTER (currency = currency_type) AS own_payments,
        min(amount) AS least_amount
    FROM current_bookings
    LEFT JOIN (SELECT DISTINCT * FROM silver_payments) USING (booking_id)
    GROUP BY booking_id, currency_type, price
)
SELECT booking_id, currency_type, price, paid, (price - paid)::DECIMAL(21, 2) AS balance, CASE
    WHEN payments = 0 THEN 'unpaid'
    WHEN own_payments < payments THEN 'mixed_currency'
    WHEN price IS NULL THEN 'no_price'
    WHEN price = paid THEN 'settled'
    WHEN least_amount < 0 AND paid <= 0 THEN 'refunded'
    WHEN price > paid THEN 'underpaid'
    ELSE 'overpaid'
END AS state
FROM received
