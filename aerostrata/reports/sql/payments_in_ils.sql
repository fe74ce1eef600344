WITH quotes AS (
    SELECT currency_type, change_date::DATE AS rate_day, max(coin_value) AS coin_value
    FROM silver_coin_change
    WHERE coin_value > 0
    GROUP BY ALL
), dated AS (
    SELECT *, (
        SELECT max(rate_day) FROM quotes WHERE currency_type = currency AND rate_day <= paid_on
    ) AS rate_day
    FROM (SELECT *, payment_date::DATE AS paid_on FROM silver_payments)
)
SELECT
    payment_id,
    payment_date,
    currency,
    amount,
    dated.rate_day,
    if(currency = 'ILS', 1, coin_value)::DECIMAL(10, 5) AS rate,
    (amount::DECIMAL(20, 2) * rate)::DECIMAL(18, 2) AS amount_ils
FROM dated
LEFT JOIN quotes ON currency_type = currency AND quotes.rate_day = dated.rate_day
