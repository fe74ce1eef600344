WITH sizes (model, write_mode, row_count, distinct_rows) AS (
    SELECT 'silver_payments', 'append', count(*), count(DISTINCT t) FROM silver_payments t
    UNION ALL
    SELECT 'silver_coin_change', 'append', count(*), count(DISTINCT t) FROM silver_coin_change t
    UNION ALL
    SELECT 'silver_check_in', 'append', count(*), count(DISTINCT t) FROM silver_check_in t
    UNION ALL
    SELECT 'silver_updates', 'append', count(*), count(DISTINCT t) FROM silver_updates t
    UNION ALL
    SELECT 'silver_flight_schedule', 'append', count(*), count(DISTINCT t)
    FROM silver_flight_schedule t
    UNION ALL
    SELECT 'silver_flight_booking', 'append', count(*), count(DISTINCT t)
    FROM silver_flight_booking t
    UNION ALL
    SELECT 'silver_flights', 'append', count(*), count(DISTINCT t) FROM silver_flights t
    UNION ALL
    SELECT 'gold_updates', 'replace', count(*), count(DISTINCT t) FROM gold_updates t
    UNION ALL
    SELECT 'gold_payments', 'replace', count(*), count(DISTINCT t) FROM gold_payments t
    UNION ALL
    SELECT 'gold_coin_change', 'replace', count(*), count(DISTINCT t) FROM gold_coin_change t
    UNION ALL
    SELECT 'gold_flights', 'merge', count(*), count(DISTINCT t) FROM gold_flights t
    UNION ALL
    SELECT 'gold_booking', 'merge', count(*), count(DISTINCT t) FROM gold_booking t
)
SELECT model, split_part(model, '_', 1) AS layer, write_mode, row_count, distinct_rows FROM sizes
