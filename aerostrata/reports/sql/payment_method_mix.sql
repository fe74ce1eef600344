WITH quotes AS (
    SELECT currency_type, change_date, max(coin_value) AS rate
    FROM silver_coin_change
    WHERE coin_value > 0
    GROUP BY ALL
), charges AS (
    SELECT
        date_trunc('month', payment_date)::DATE AS payment_month,
        ifnull(upper(trim(transaction_type, e' \t\r\n\f\x0b')), 'UNKNOWN') AS method,
        (amount::DECIMAL(20, 2) * if(currency = 'ILS', 1, rate))::DECIMAL(18, 2) AS amount_ils
    FROM (SELECT DISTINCT * FROM silver_payments WHERE amount > 0 AND payment_date IS NOT NULL)
    ASOF LEFT JOIN quotes ON currency = currency_type AND payment_date >= change_date
)
SELECT
    payment_month,
    method,
    count(*) AS charges,
    count(*) - count(amount_ils) AS unconverted_charges,
    sum(amount_ils)::DECIMAL(28, 2) AS charged_ils,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_month) AS charge_share
FROM charges
GROUP BY payment_month, method
