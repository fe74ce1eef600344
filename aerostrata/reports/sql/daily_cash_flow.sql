WITH days AS (
    SELECT
        currency,
        payment_date::DATE AS payment_day,
        count(*) AS payments,
        sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS charged,
        sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS refunded,
        sum(amount)::DECIMAL(28, 2) AS net
    FROM (SELECT DISTINCT * FROM silver_payments)
    WHERE payment_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    (sum(e.net) FILTER (e.payment_day >= d.payment_day - 6))::DECIMAL(28, 2) AS net_7_days,
    sum(e.net)::DECIMAL(28, 2) AS running_net
FROM days d
JOIN days e ON e.currency IS NOT DISTINCT FROM d.currency AND e.payment_day <= d.payment_day
GROUP BY ALL
