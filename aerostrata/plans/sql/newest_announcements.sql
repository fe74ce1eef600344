SELECT DISTINCT ON (flight_id) *
FROM silver_updates
ORDER BY update_time DESC, new_departure_date DESC, status DESC NULLS LAST
