SELECT
    topic,
    date_trunc('hour', msg_time) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (seconds_behind > 3600) AS late_messages,
    max(seconds_behind) AS max_lag_seconds
FROM (
    SELECT topic, msg_time, date_sub('second', checked_in, msg_time) AS seconds_behind
    FROM message_check_ins
    UNION ALL
    SELECT topic, msg_time, date_sub('second', update_time, msg_time) FROM message_announcements
)
GROUP BY ALL
