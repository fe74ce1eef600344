WITH places AS (
    SELECT user_id, count(*) AS destinations,
        first(destination ORDER BY trips DESC, destination) AS favourite
    FROM (
        SELECT user_id, destination, count(*) AS trips
        FROM gold_booking
        WHERE destination NOT IN ('', 'UNKNOWN')
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    user_id,
    count(*) AS bookings,
    count(check_in_date) AS checked_in,
    ifnull(sum(flight_price_ils), 0)::DECIMAL(28, 2) AS revenue_ils,
    min(booking_date) AS first_booking,
    max(booking_date) AS last_booking,
    ifnull(max(places.destinations), 0) AS destinations,
    max(favourite) AS favourite_destination
FROM gold_booking
LEFT JOIN places USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
