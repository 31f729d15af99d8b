-- The lines of every entity's files, split into fields.
SELECT
    regexp_extract(file_name, '^(customers|products|orders|order_items|payments|support_tickets)') AS entity,
    file_name, line_no, line_text,
    max(landed_at) OVER (PARTITION BY file_name) AS ingested_at,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM landing_lines
WHERE entity <> '' AND file_name LIKE '%.csv'
