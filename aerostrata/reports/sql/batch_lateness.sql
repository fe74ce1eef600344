WITH delivered AS (
    SELECT 'silver_payments' AS model, batch, paid_at AS happened
    FROM screened_payments
    WHERE NOT (bad_date OR bad_data)
    UNION ALL
    SELECT 'silver_flight_booking', batch, booked_at
    FROM screened_bookings
    WHERE NOT (bad_booking OR bad_user OR bad_date)
), marks AS (
    SELECT *, (SELECT max(happened) FROM delivered WHERE model = b.model AND batch < b.batch)
        AS watermark
    FROM (SELECT DISTINCT model, batch FROM delivered) b
)
SELECT
    model,
    batch,
    count(*) AS row_count,
    watermark,
    count(*) FILTER (happened <= watermark) AS late_rows,
    max(date_sub('hour', happened, watermark)) FILTER (happened <= watermark) AS max_late_hours
FROM delivered
JOIN marks USING (model, batch)
GROUP BY model, batch, watermark
