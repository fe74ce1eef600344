SELECT
    fields[1] AS row_date,
    fields[2] AS booking_id,
    fields[3] AS user_id,
    fields[4] AS destination,
    fields[5] AS f_n,
    fields[6] AS d_d,
    fields[7] AS passenger_count,
    fields[8] AS price,
    fields[9] AS booking_date,
    batch
FROM landed_fields
WHERE feed = 'booking' AND fields[6] IS DISTINCT FROM 'D_D'
