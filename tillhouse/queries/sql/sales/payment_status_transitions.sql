WITH versions AS (
    SELECT * FROM raw_payments WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id, updated_at
        ORDER BY ingested_at DESC, order_id DESC, payment_method DESC, amount DESC, status DESC, payment_date DESC,
                 created_at DESC
    ) = 1
),
pairs AS (
    SELECT
        lag(term) OVER in_order AS from_status, term AS to_status, amount,
        epoch_us(updated_at) - epoch_us(lag(updated_at) OVER in_order) AS micros
    FROM versions
    LEFT JOIN vocabulary_terms ON vocabulary = 'payment_status' AND spelling = lower(trim(status, ' '))
    WINDOW in_order AS (PARTITION BY payment_id ORDER BY updated_at)
)
SELECT
    from_status, to_status, count(*) AS transition_count, sum(amount) AS amount_total,
    sum(micros) / 1e6 / count(*) / 3600 AS mean_hours
FROM pairs
WHERE from_status <> to_status
GROUP BY ALL
