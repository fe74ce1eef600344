WITH charges AS (
    SELECT DISTINCT payment_id, payment_date, currency, amount, booking_id
    FROM silver_payments
    WHERE amount > 0
)
SELECT c.*, max(twin.payment_date) AS previous_date
FROM charges c
JOIN charges twin
    ON twin.booking_id = c.booking_id AND twin.currency = c.currency AND twin.amount = c.amount
WHERE twin.payment_id <> c.payment_id
    AND twin.payment_date BETWEEN c.payment_date - INTERVAL 600 SECOND AND c.payment_date
    AND (twin.payment_date < c.payment_date OR twin.payment_id < c.payment_id)
GROUP BY ALL
