SELECT
    airline_name,
    date_trunc('month', departure_date)::DATE AS departure_month,
    count(*) AS flights,
    count(*) FILTER (status = 'CANCELLED') AS cancelled,
    count(delay) AS timed,
    count(*) FILTER (delay > 15) AS delayed,
    avg(delay) AS avg_delay_minutes,
    median(delay::DOUBLE) AS median_delay_minutes
FROM (
    SELECT *, if(status = 'CANCELLED', NULL, date_sub('minute', departure_date, new_departure_date))
        AS delay
    FROM gold_flights
)
GROUP BY ALL
