SELECT
    fields[1] AS row_date,
    fields[2] AS flight_number,
    fields[3] AS departure,
    fields[4] AS total_seats,
    fields[5] AS fuel_consumption,
    fields[6] AS fuel_price_per_liter,
    fields[7] AS crew_members
FROM landed_fields
WHERE feed = 'flights' AND line_no <> 1
