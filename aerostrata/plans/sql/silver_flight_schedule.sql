WITH numbered AS (
    SELECT *, upper(regexp_replace(flightnumber, '[^[:alnum:]]', '', 'g')) AS flight_number
    FROM screened_schedule
    WHERE departure_day IS NOT NULL
)
SELECT DISTINCT
    md5(flight_number || '_' || strftime(departure_day, '%Y-%m-%d')) AS flight_id,
    flight_number,
    upper(trim(ifnull(departure, 'UNKNOWN'), e' \t\r\n\f\x0b')) AS departure_airport,
    upper(trim(ifnull(destination, 'UNKNOWN'), e' \t\r\n\f\x0b')) AS destination_airport,
    upper(trim(ifnull(airline, 'UNKNOWN'), e' \t\r\n\f\x0b')) AS airline_name,
    departure_day::DATE
        + if(regexp_full_match(clock, '([01]?\d|2[0-3]):[0-5]\d'), clock, '0:00')::TIME
            AS departure_date
FROM numbered
