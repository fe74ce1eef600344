WITH keys (model, key_text) AS (
    SELECT 'silver_flight_booking', booking_id::VARCHAR FROM silver_flight_booking
    UNION ALL
    SELECT 'silver_flight_schedule', flight_id FROM silver_flight_schedule
    UNION ALL
    SELECT 'silver_flights', flight_id FROM silver_flights
    UNION ALL
    SELECT 'silver_coin_change', currency_type || ' ' || change_date::DATE FROM silver_coin_change
    UNION ALL
    SELECT 'silver_check_in', booking_id::VARCHAR
    FROM numbered_check_ins GROUP BY booking_id, check_in_date
)
SELECT model, key_text, count(*) AS row_count
FROM keys
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
