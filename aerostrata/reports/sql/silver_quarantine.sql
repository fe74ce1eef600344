SELECT source_name, fault[1] AS column_name, fault[2] AS bad_value, count(*) AS row_count
FROM (SELECT source_name, unnest(faults) AS fault FROM row_faults)
GROUP BY ALL
