SELECT
    *,
    split_part(trim(departuredate, e' \t\r\n\f\x0b'), ' ', 1) AS day_text,
    trim(departuretime, e' \t\r\n\f\x0b') AS clock,
    CASE
        WHEN contains(day_text, '0000') THEN NULL
        WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(day_text, '%d/%m/%Y')
        WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') AND NOT contains(departuredate, '/')
            THEN try_cast(day_text AS TIMESTAMP)
    END AS departure_day
FROM raw_flight_schedule
WHERE flightnumber IS NOT NULL AND departuredate IS NOT NULL
