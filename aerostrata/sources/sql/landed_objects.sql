SELECT feed, batch, CASE WHEN json_valid(line_text) THEN line_text END AS document
FROM landing_lines
WHERE json_type(document) = 'OBJECT'
