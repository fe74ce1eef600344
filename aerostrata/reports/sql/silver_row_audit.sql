WITH sizes (source_name, raw_rows, silver_rows) AS (
    SELECT 'raw_payments', count(*), (SELECT count(*) FROM silver_payments) FROM raw_payments
    UNION ALL
    SELECT 'raw_coin_change', count(*), (SELECT count(*) FROM silver_coin_change)
    FROM raw_coin_change
    UNION ALL
    SELECT 'raw_check_in', count(*), (SELECT count(*) FROM silver_check_in) FROM raw_check_in
    UNION ALL
    SELECT 'raw_updates', count(*), (SELECT count(*) FROM silver_updates) FROM raw_updates
    UNION ALL
    SELECT 'raw_flight_booking', count(*), (SELECT count(*) FROM silver_flight_booking)
    FROM raw_flight_booking
    UNION ALL
    SELECT 'raw_flight_schedule', count(*), (SELECT count(*) FROM silver_flight_schedule)
    FROM raw_flight_schedule
    UNION ALL
    SELECT 'raw_flights', count(*), (SELECT count(*) FROM silver_flights) FROM raw_flights
)
SELECT
    source_name,
    raw_rows,
    raw_rows - count(faults) AS dropped_rows,
    count(*) FILTER (len(faults) > 0) AS quarantined_rows,
    count(*) FILTER (len(faults) = 0) AS accepted_rows,
    silver_rows
FROM sizes
LEFT JOIN row_faults USING (source_name)
GROUP BY source_name, raw_rows, silver_rows
