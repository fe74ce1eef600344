-- One row per raw row that is not dropped, with the (column, value) pairs that quarantine it.
WITH checks AS (
    SELECT
        'raw_payments' AS source_name,
        [if(bad_date, ['payment_date', payment_date], NULL),
            if(bad_data, ['payment_data', payment_data], NULL)] AS found
    FROM screened_payments
    UNION ALL
    SELECT 'raw_flight_booking', [
        if(bad_booking, ['booking_id', booking_id], NULL),
        if(bad_user, ['user_id', user_id], NULL),
        if(bad_date, ['booking_date', booking_date], NULL)
    ]
    FROM screened_bookings
    UNION ALL
    SELECT 'raw_flight_schedule',
        [if(departure_day IS NULL, ['departuredate', departuredate], NULL)]
    FROM screened_schedule
    UNION ALL
    SELECT 'raw_flights', [if(bad_day, [day_column, day_value], NULL)] FROM screened_flights
    UNION ALL
    SELECT 'raw_coin_change', [if(
        regexp_full_match(date_used, '[[:space:]]*\d{4}-\d\d?-\d\d?[[:space:]]*')
            AND year(try_cast(date_used AS DATE)) > 0,
        NULL, ['date_used', date_used]
    )]
    FROM raw_coin_change
    WHERE date_used IS NOT NULL
    UNION ALL
    SELECT 'raw_check_in', [
        if(
            regexp_full_match(check_in_date, '[[:space:]]*\d{4}-\d\d?-\d\d?[[:space:]]*')
                AND year(try_cast(check_in_date AS DATE)) > 0,
            NULL, ['check_in_date', check_in_date]
        ),
        if(
            regexp_full_match(
                trim(check_in_time, e' \t\r\n\f\x0b'),
                '([01]?\d|2[0-3]):[0-5]\d|(0?[1-9]|1[0-2]):[0-5]\d [AP]M'
            ),
            NULL, ['check_in_time', check_in_time]
        )
    ]
    FROM raw_check_in
    WHERE flight_number || departure_date || check_in_date || check_in_time IS NOT NULL
    UNION ALL
    SELECT 'raw_updates', list_filter(
        [['new_departure_date', new_departure_date], ['update_time', update_time]],
        lambda pair: (
            regexp_full_match(
                trim(pair[2], e' \t\r\n\f\x0b'),
                '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
            ) AND year(try_cast(trim(pair[2], e' \t\r\n\f\x0b') AS TIMESTAMP)) > 0
        ) IS NOT TRUE
    )
    FROM raw_updates
    WHERE flight_number || departure_date || new_departure_date || update_time IS NOT NULL
)
SELECT source_name, list_filter(found, lambda pair: pair IS NOT NULL) AS faults FROM checks
