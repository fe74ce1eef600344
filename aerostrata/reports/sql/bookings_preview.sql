SELECT * FROM gold_booking ORDER BY booking_id LIMIT 10
