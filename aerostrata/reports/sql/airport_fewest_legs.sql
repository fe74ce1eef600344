WITH RECURSIVE routes AS (
    SELECT DISTINCT origin, destination FROM flight_legs
), chains (origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1, destination FROM routes
    UNION ALL
    SELECT c.origin, r.destination, min(c.legs) + 1, min(c.first_stop)
    FROM chains c
    JOIN routes r ON r.origin = c.destination AND r.destination <> c.origin
    ANTI JOIN recurring.chains known ON known.origin = c.origin
        AND known.destination = r.destination
    GROUP BY c.origin, r.destination
)
SELECT * FROM chains
