SELECT DISTINCT ON (booking_id, currency) *
FROM silver_payments
ORDER BY payment_date NULLS LAST, payment_id, amount NULLS LAST, transaction_type NULLS LAST
