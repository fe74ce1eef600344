SELECT
    booking_id,
    currency,
    count(*) AS payments,
    sum(amount)::DECIMAL(20, 2) AS total_amount,
    max(payment_date) AS last_payment
FROM (SELECT DISTINCT * FROM silver_payments)
WHERE booking_id IS NOT NULL
GROUP BY ALL
