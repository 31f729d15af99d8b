SELECT entity, file_name, column_name, min(place) AS place
FROM (
    SELECT entity, file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
    FROM landed_lines
    WHERE is_header
)
WHERE column_name IS NOT NULL
GROUP BY ALL
