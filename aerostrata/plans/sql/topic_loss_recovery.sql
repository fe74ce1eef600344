WITH sent AS (
    SELECT
        topic, msg_time, msg_partition, msg_offset, flight_id,
        ltrim(trim(booking_id, e' \t\r\n\f\x0b'), '0') AS subject,
        checked_in AS event_minute
    FROM message_check_ins
    UNION ALL
    SELECT
        topic, msg_time, msg_partition, msg_offset, flight_id,
        status,
        date_trunc('minute', update_time)
    FROM message_announcements
), lost AS (
    SELECT topic, flight_id, subject, event_minute FROM sent
    EXCEPT
    SELECT
        'flight-checkin-topic', flight_id,
        ltrim(trim(booking_id, e' \t\r\n\f\x0b'), '0'), check_in_date
    FROM silver_check_in
    EXCEPT
    SELECT 'flight-updates-topic', flight_id, status, date_trunc('minute', update_time)
    FROM silver_updates
)
SELECT
    topic, flight_id, subject, event_minute,
    count(*) OVER event AS records,
    msg_partition, msg_offset
FROM sent
WHERE EXISTS (
    FROM lost
    WHERE lost.topic = sent.topic AND lost.flight_id = sent.flight_id
        AND lost.event_minute = sent.event_minute AND lost.subject IS NOT DISTINCT FROM sent.subject
)
WINDOW event AS (PARTITION BY topic, flight_id, subject, event_minute)
QUALIFY row_number() OVER (event ORDER BY msg_time, msg_partition, msg_offset) = 1
