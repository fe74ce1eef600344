SELECT
    c.*,
    status,
    update_time,
    new_departure_date,
    date_sub('minute', check_in_date, new_departure_date) AS minutes_to_expected_departure
FROM (SELECT DISTINCT * FROM silver_check_in) c
ASOF LEFT JOIN (
    SELECT DISTINCT ON (flight_id, update_time) *
    FROM silver_updates
    ORDER BY new_departure_date DESC, status DESC NULLS LAST
) u ON u.flight_id = c.flight_id AND c.check_in_date >= u.update_time
