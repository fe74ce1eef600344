SELECT departure_airport, date_trunc('hour', check_in_date) AS hour_start, count(*) AS check_ins
FROM (SELECT DISTINCT flight_id, booking_id, check_in_date FROM stream_silver_check_in)
LEFT JOIN gold_flights USING (flight_id)
GROUP BY ALL
