WITH RECURSIVE busiest AS (
    SELECT destination AS hub
    FROM flight_legs GROUP BY destination ORDER BY count(*) DESC, destination LIMIT 1
), journeys (flight_id, origin, departure_date, legs) USING KEY (flight_id) AS (
    SELECT flight_id, origin, departure_date, 1 FROM flight_legs JOIN busiest ON destination = hub
    UNION ALL
    SELECT DISTINCT a.flight_id, a.origin, a.departure_date, j.legs + 1
    FROM journeys j
    JOIN flight_legs a
        ON a.destination = j.origin
        AND j.departure_date BETWEEN a.departure_date + INTERVAL 3 HOUR
            AND a.departure_date + INTERVAL 72 HOUR
    ANTI JOIN recurring.journeys known ON known.flight_id = a.flight_id
)
SELECT flight_id, (SELECT hub FROM busiest) AS hub, legs AS legs_to_hub
FROM flight_legs
LEFT JOIN journeys USING (flight_id)
