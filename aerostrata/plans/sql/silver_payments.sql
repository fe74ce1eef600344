SELECT
    payment_id,
    try_cast(regexp_extract(payment_id, '(?:^|\D)(\d{5,18})$', 1) AS BIGINT) AS booking_id,
    paid_at AS payment_date,
    currency,
    transaction_type,
    amount
FROM screened_payments
WHERE NOT bad_date AND NOT bad_data
