SELECT
    file_name, landed_at, line_count,
    first(file_name) OVER (PARTITION BY entity, content ORDER BY landed_at, file_name) AS first_file_name
FROM (
    SELECT
        file_name, max(landed_at) AS landed_at, count(*) AS line_count, list_sort(list(line_text)) AS content,
        regexp_extract(file_name, '^(customers|products|orders|order_items|payments|support_tickets)', 1) AS entity
    FROM landing_lines
    WHERE line_text <> '' AND ends_with(file_name, '.csv')
    GROUP BY file_name
)
WHERE entity <> '' AND line_count > 1
QUALIFY file_name <> first_file_name
