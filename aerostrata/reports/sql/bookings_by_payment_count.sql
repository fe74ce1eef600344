SELECT num_of_payments, count(*) AS bookings FROM gold_booking GROUP BY ALL
