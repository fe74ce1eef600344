SELECT DISTINCT ON (flight_id) flight_id, status, new_departure_date, update_time
FROM message_announcements
ORDER BY update_time DESC, new_departure_date DESC, status DESC NULLS LAST
