WITH texts AS (
    SELECT *, try(decode(payload)) AS body, CASE WHEN json_valid(body) THEN body END AS document
    FROM flight_messages
)
SELECT *, CASE
    WHEN topic NOT IN ('flight-checkin-topic', 'flight-updates-topic') THEN 'unknown_topic'
    WHEN payload IS NULL THEN 'no_payload'
    WHEN body IS NULL THEN 'bad_utf8'
    WHEN document IS NULL THEN 'bad_json'
    WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
END AS reason
FROM texts
