SELECT coalesce(term, strip_accents(country)) AS country, count(*) AS customer_count
FROM dim_customer_current
LEFT JOIN vocabulary_terms ON vocabulary = 'country' AND spelling = lower(strip_accents(country))
GROUP BY ALL
