SELECT
    product_id, sku,
    array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(product_name, ' ')), ' ')], ' ') AS product_name,
    coalesce(
        (SELECT term FROM vocabulary_terms
         WHERE vocabulary = 'category' AND spelling = lower(trim(category, ' '))),
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(category, ' ')), ' ')], ' ')
    ) AS category,
    description,
    if(unit_price >= 0, unit_price, NULL) AS unit_price,
    (unit_price < 0) IS TRUE AS had_invalid_price,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'product_status' AND spelling = lower(trim(status, ' '))) AS status,
    created_at, updated_at, ingested_at
FROM latest_products
