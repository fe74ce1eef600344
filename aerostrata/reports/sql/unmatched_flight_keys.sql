WITH counted AS (
    SELECT 'silver_check_in' AS model, flight_id, count(*) AS row_count
    FROM silver_check_in GROUP BY ALL
    UNION ALL
    SELECT 'silver_updates', flight_id, count(*) FROM silver_updates GROUP BY ALL
), spellings AS (
    SELECT DISTINCT
        upper(regexp_replace(flight_number, '[^[:alnum:]]', '', 'g')) AS code,
        trim(departure_date, e' \t\r\n\f\x0b') AS day_text
    FROM (
        SELECT flight_number, departure_date FROM raw_check_in
        UNION
        SELECT flight_number, departure_date FROM raw_updates
    )
), repaired AS (
    SELECT *, md5(code || '_' || day_text) AS flight_id, md5(code || '_' || CASE
        WHEN regexp_full_match(day_text, '\d\d-\d\d-\d{4}')
            THEN day_text[7:10] || day_text[3:6] || day_text[1:2]
        WHEN regexp_full_match(day_text, '\d{4}/\d\d/\d\d') THEN replace(day_text, '/', '-')
    END) AS candidate
    FROM spellings
)
SELECT
    model,
    flight_id,
    code AS flight_number,
    day_text AS departure_text,
    row_count,
    if(candidate IN (SELECT flight_id FROM silver_flight_schedule), candidate, NULL)
        AS repaired_flight_id
FROM counted
JOIN repaired USING (flight_id)
WHERE flight_id NOT IN (SELECT flight_id FROM silver_flight_schedule)
