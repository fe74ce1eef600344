WITH visits AS (
    SELECT DISTINCT
        booking_id,
        check_in_date,
        (dense_rank() OVER (PARTITION BY booking_id ORDER BY check_in_date))::INTEGER AS check_in_no
    FROM numbered_check_ins
)
SELECT booking_id, check_in_date, check_in_no
FROM current_bookings LEFT JOIN visits USING (booking_id)
