SELECT DISTINCT ON (flight_id)
    flight_id,
    code AS flight_number,
    departure_day::TIMESTAMP AS departure_timestamp,
    CASE WHEN regexp_full_match(fuel_consumption, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN try_cast(fuel_consumption AS INTEGER) END AS fuel_consumption,
    CASE WHEN regexp_full_match(fuel_price_per_liter, '[[:space:]]*[+-]?\d+(\.\d+)?[[:space:]]*')
        THEN try_cast(fuel_price_per_liter AS DECIMAL(10, 4)) END AS fuel_price_per_liter,
    CASE WHEN regexp_full_match(crew_members, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN try_cast(crew_members AS INTEGER) END AS crew_members,
    CASE WHEN regexp_full_match(
        report_text, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
    ) AND report_text NOT LIKE '0000%' THEN try_cast(report_text AS TIMESTAMP) END AS reported_at
FROM (SELECT *, trim(row_date, e' \t\r\n\f\x0b') AS report_text FROM screened_flights)
WHERE flight_id IS NOT NULL
ORDER BY reported_at DESC NULLS LAST, 4 DESC NULLS LAST, 5 DESC NULLS LAST, 6 DESC NULLS LAST
