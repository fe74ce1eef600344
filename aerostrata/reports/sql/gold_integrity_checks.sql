WITH flight_verdicts AS (
    SELECT
        flight_id AS key,
        departure_airport IN ('', 'UNKNOWN') OR destination_airport IN ('', 'UNKNOWN')
            AS unknown_airport,
        NOT unknown_airport AND departure_airport = destination_airport AS lands_where_it_left,
        fuel_consumption IS NULL OR fuel_price_per_liter IS NULL AS no_fuel_figures,
        update_time IS NULL AS never_announced
    FROM gold_flights
), booking_verdicts AS (
    SELECT
        booking_id AS key,
        destination IS NULL AS unscheduled_flight,
        user_id IS NULL AS no_customer,
        (passenger_count > 0) IS NOT TRUE AS no_passengers,
        (flight_price_ils > 0) IS NOT TRUE AS no_positive_price,
        (check_in_date < booking_date) IS TRUE AS checked_in_before_booking,
        (checkin_to_departure_minutes < 0) IS TRUE AS checked_in_after_departure
    FROM gold_booking
)
SELECT
    'gold_flights' AS model,
    check_name,
    count(*) AS checked_rows,
    count(*) FILTER (fails) AS failing_rows,
    min(key) FILTER (fails) AS first_key
FROM (UNPIVOT flight_verdicts ON COLUMNS(* EXCLUDE (key)) INTO NAME check_name VALUE fails)
GROUP BY check_name
UNION ALL
SELECT
    'gold_booking', check_name, count(*), count(*) FILTER (fails),
        (min(key) FILTER (fails))::VARCHAR
FROM (UNPIVOT booking_verdicts ON COLUMNS(* EXCLUDE (key)) INTO NAME check_name VALUE fails)
GROUP BY check_name
