SELECT
    *,
    if(trim(departure, e' \t\r\n\f\x0b') <> '', 'departure', 'row_date') AS day_column,
    if(day_column = 'departure', departure, row_date) AS day_value,
    ifnull(trim(day_value, e' \t\r\n\f\x0b'), '') AS time_text,
    CASE WHEN regexp_full_match(
        time_text, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
    ) AND time_text NOT LIKE '0000%'
        THEN try_cast(time_text AS TIMESTAMP)::DATE END AS departure_day,
    upper(regexp_replace(flight_number, '[^[:alnum:]]', '', 'g')) AS code,
    md5(code || '_' || strftime(departure_day, '%Y-%m-%d')) AS flight_id,
    time_text <> '' AND departure_day IS NULL AS bad_day
FROM raw_flights
WHERE flight_number IS NOT NULL AND coalesce(departure, row_date) IS NOT NULL
