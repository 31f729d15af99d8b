-- One row per landed record and declared column. `fitting` is the text if it fits the column's type.
SELECT *,
    CASE WHEN CASE declared_type
        WHEN 'VARCHAR' THEN true
        WHEN 'INT' THEN regexp_full_match(raw_value, '[+-]?\d+') AND try_cast(raw_value AS INT) IS NOT NULL
        WHEN 'BIGINT' THEN regexp_full_match(raw_value, '[+-]?\d+') AND try_cast(raw_value AS BIGINT) IS NOT NULL
        WHEN 'DECIMAL(10,2)' THEN regexp_full_match(raw_value, '[+-]?0*\d{1,8}(\.\d\d?)?')
        WHEN 'DECIMAL(12,2)' THEN regexp_full_match(raw_value, '[+-]?0*\d{1,10}(\.\d\d?)?')
        WHEN 'DATE' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d') AND try_cast(raw_value AS DATE) IS NOT NULL
        WHEN 'TIMESTAMP' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            AND try_cast(raw_value AS TIMESTAMP) IS NOT NULL
    END THEN raw_value END AS fitting,
    raw_value IS NOT NULL AND fitting IS NULL AS is_misfit
FROM (
    SELECT entity, file_name, line_no, ingested_at, column_name, declared_type, is_id, fields[place] AS raw_value
    FROM landed_lines
    JOIN declared_columns USING (entity)
    LEFT JOIN landed_headers USING (entity, file_name, column_name)
    WHERE NOT is_header AND line_text <> ''
)
