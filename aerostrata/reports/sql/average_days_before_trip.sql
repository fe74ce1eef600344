SELECT sign(hours) * ((200 * abs(hours) + 24 * n) // (48 * n)) / 100 AS avg_days_before_trip
FROM (
    SELECT sum(from_booking_to_check_in_hours) AS hours, count(from_booking_to_check_in_hours) AS n
    FROM gold_booking
)
