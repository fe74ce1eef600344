WITH members AS (
    SELECT user_id, booking_date,
        date_trunc('month', min(booking_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM gold_booking
    WHERE user_id IS NOT NULL AND booking_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM members GROUP BY ALL
), activity AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, booking_date::DATE)::INTEGER AS months_since,
        count(DISTINCT user_id) AS active_users,
        count(*) AS bookings
    FROM members
    GROUP BY ALL
)
SELECT *, active_users / cohort_users AS retention FROM activity JOIN sizes USING (cohort_month)
