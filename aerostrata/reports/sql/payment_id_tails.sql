SELECT
    CASE WHEN regexp_full_match(right(payment_id, 5), '\d{5}')
        THEN try_cast(right(payment_id, 5) AS INTEGER) END AS tail_id,
    count(*) AS payments,
    count(DISTINCT booking_id) AS bookings,
    count(DISTINCT booking_id) > 1 AS ambiguous
FROM silver_payments
GROUP BY ALL
