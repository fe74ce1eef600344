SELECT * REPLACE (
    CASE WHEN regexp_full_match(booking_id, '[[:space:]]*\d+[[:space:]]*')
        THEN try_cast(booking_id AS BIGINT) END AS booking_id
)
FROM silver_check_in
