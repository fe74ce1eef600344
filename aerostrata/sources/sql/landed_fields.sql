SELECT feed, batch, line_no, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
) AS fields
FROM landing_lines
WHERE trim(line_text, e' \t\r\n\f\x0b') <> ''
