SELECT msg_partition, msg_offset, flight_id, booking_id, checked_in AS check_in_date
FROM message_check_ins
