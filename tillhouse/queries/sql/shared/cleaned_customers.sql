SELECT
    customer_id,
    array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(full_name, ' ')), ' ')], ' ') AS full_name,
    CASE WHEN trim(email, ' ') <> '' THEN lower(trim(email, ' ')) END AS email,
    CASE WHEN length(digits) >= 7 THEN
        if(regexp_matches(phone, '^ *(\+|00)'), '+', '') || digits[if(regexp_matches(phone, '^ *00'), 3, 1):]
    END AS phone,
    city,
    coalesce(
        (SELECT term FROM vocabulary_terms
         WHERE vocabulary = 'country' AND spelling = lower(trim(country, ' '))),
        array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(country, ' ')), ' ')], ' ')
    ) AS country,
    (SELECT term FROM vocabulary_terms
     WHERE vocabulary = 'segment' AND spelling = lower(trim(segment, ' '))) AS segment,
    signup_date, created_at, updated_at, ingested_at
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM raw_customers)
