WITH instants AS (
    SELECT DISTINCT ON (flight_id, update_time) *
    FROM silver_updates
    ORDER BY new_departure_date DESC, status DESC NULLS LAST
), compared AS (
    SELECT *, (lag(status) OVER w IS DISTINCT FROM status)
        OR (lag(new_departure_date) OVER w IS DISTINCT FROM new_departure_date) AS opens
    FROM instants
    WINDOW w AS (PARTITION BY flight_id ORDER BY update_time)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY flight_id ORDER BY update_time))::INTEGER
        AS version
    FROM compared
)
SELECT
    flight_id,
    version,
    status,
    new_departure_date,
    min(update_time) AS valid_from,
    lead(min(update_time)) OVER (PARTITION BY flight_id ORDER BY version) AS valid_to,
    count(*) AS announcements
FROM numbered
GROUP BY flight_id, version, status, new_departure_date
