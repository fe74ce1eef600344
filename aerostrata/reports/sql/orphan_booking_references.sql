SELECT
    booking_id,
    count(*) FILTER (kind = 'payment') AS payments,
    count(*) FILTER (kind = 'check-in') AS check_ins,
    min(seen) AS first_seen,
    max(seen) AS last_seen
FROM (
    SELECT booking_id, payment_date AS seen, 'payment' AS kind FROM silver_payments
    UNION ALL
    SELECT booking_id, check_in_date, 'check-in' FROM numbered_check_ins
)
ANTI JOIN silver_flight_booking USING (booking_id)
WHERE booking_id IS NOT NULL
GROUP BY ALL
