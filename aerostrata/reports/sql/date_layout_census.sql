WITH feeds AS (
    SELECT 'raw_payments' AS source_name, payment_date FROM raw_payments
    UNION ALL BY NAME
    SELECT 'raw_coin_change' AS source_name, date_used FROM raw_coin_change
    UNION ALL BY NAME
    SELECT 'raw_check_in' AS source_name, check_in_date, check_in_time, departure_date
    FROM raw_check_in
    UNION ALL BY NAME
    SELECT 'raw_updates' AS source_name, departure_date, new_departure_date, update_time
    FROM raw_updates
    UNION ALL BY NAME
    SELECT 'raw_flight_booking' AS source_name, d_d, booking_date FROM raw_flight_booking
    UNION ALL BY NAME
    SELECT 'raw_flight_schedule' AS source_name, departuredate, departuretime
    FROM raw_flight_schedule
    UNION ALL BY NAME
    SELECT 'raw_flights' AS source_name, row_date, departure FROM raw_flights
)
SELECT
    source_name,
    column_name,
    translate(trim(sent, e' \t\r\n\f\x0b'), '0123456789', '9999999999') AS layout,
    count(*) AS row_count
FROM (UNPIVOT feeds ON COLUMNS(* EXCLUDE (source_name)) INTO NAME column_name VALUE sent)
GROUP BY ALL
