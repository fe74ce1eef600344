WITH arrivals AS (
    SELECT DISTINCT flight_id, try_cast(booking_id AS BIGINT) AS booking_id, true AS arrived
    FROM stream_silver_check_in
    WHERE regexp_full_match(booking_id, '[[:space:]]*\d+[[:space:]]*')
), parties AS (
    SELECT * FROM current_bookings LEFT JOIN arrivals USING (flight_id, booking_id)
)
SELECT
    flight_id,
    count(booking_id) AS bookings,
    count(arrived) AS checked_in_bookings,
    ifnull(sum(passenger_count) FILTER (arrived), 0)::BIGINT AS checked_in_passengers,
    last_check_in
FROM (SELECT flight_id, max(check_in_date) AS last_check_in
    FROM stream_silver_check_in GROUP BY ALL)
LEFT JOIN parties USING (flight_id)
GROUP BY ALL
