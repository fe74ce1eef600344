SELECT ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(18, 2)
    AS avg_price_ils
FROM (SELECT sum((flight_price_ils * 100)::BIGINT) AS cents, count(flight_price_ils) AS n
    FROM gold_booking)
