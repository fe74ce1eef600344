SELECT flight_id, booking_id, min(check_in_date) AS check_in_date, cancelled_at
FROM stream_silver_check_in
JOIN (
    SELECT flight_id, min(update_time) AS cancelled_at
    FROM message_announcements
    WHERE status = 'CANCELLED'
    GROUP BY ALL
) USING (flight_id)
WHERE booking_id IS NOT NULL
GROUP BY ALL
