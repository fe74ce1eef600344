WITH documents AS (
    SELECT
        *,
        trim(payment_date, e' \t\r\n\f\x0b') AS time_text,
        CASE WHEN json_valid(payment_data) THEN payment_data END AS document
    FROM raw_payments
    WHERE payment_id IS NOT NULL AND payment_data IS NOT NULL
), fields AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            time_text, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?'
        ) AND time_text NOT LIKE '0000%' THEN try_cast(time_text AS TIMESTAMP) END AS paid_at,
        list_transform(['$.currency', '$.transaction_type', '$.amount'], lambda path:
            CASE WHEN json_type(document, path) NOT IN ('OBJECT', 'ARRAY')
                THEN json_extract_string(document, path) END
        ) AS scalars
    FROM documents
)
SELECT
    payment_id,
    payment_date,
    payment_data,
    batch,
    paid_at,
    scalars[1] AS currency,
    scalars[2] AS transaction_type,
    CASE WHEN json_type(document, '$.amount') = 'DOUBLE'
        OR regexp_full_match(scalars[3], '[[:space:]]*[+-]?\d+(\.\d+)?[[:space:]]*')
        THEN try_cast(scalars[3] AS DECIMAL(10, 2)) END AS amount,
    payment_date IS NOT NULL AND paid_at IS NULL AS bad_date,
    document IS NULL OR (scalars[3] IS NOT NULL AND amount IS NULL) AS bad_data
FROM fields
