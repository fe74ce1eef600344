WITH quotes AS (
    SELECT date_used, 'USD' AS currency_type, ils_to_usd AS rate FROM raw_coin_change
    UNION ALL
    SELECT date_used, 'EUR', ils_to_eur FROM raw_coin_change
)
SELECT
    try_cast(trim(date_used, e' \t\r\n\f\x0b') AS TIMESTAMP) AS change_date,
    currency_type,
    try_cast(if(rate = 0, 0, 1 / rate)::VARCHAR AS DECIMAL(10, 5)) AS coin_value
FROM quotes
WHERE regexp_full_match(date_used, '[[:space:]]*\d{4}-\d\d?-\d\d?[[:space:]]*')
    AND year(change_date) > 0
    AND coin_value IS NOT NULL
