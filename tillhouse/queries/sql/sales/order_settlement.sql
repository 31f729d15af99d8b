SELECT
    order_id, total_amount,
    count(payment_id) AS attempt_count,
    count(*) FILTER (amount_mismatch_flag) AS mismatch_count,
    coalesce(sum(amount) FILTER (p.status = 'Approved'), 0) AS approved_amount,
    coalesce(sum(amount) FILTER (p.status = 'Refunded'), 0) AS refunded_amount,
    total_amount - approved_amount AS balance,
    CASE
        WHEN total_amount IS NULL THEN 'unknown'
        WHEN balance BETWEEN -0.01 AND 0.01 THEN 'settled'
        WHEN count(*) FILTER (p.status = 'Approved') = 0 THEN 'unpaid'
        WHEN balance > 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS outcome
FROM silver_orders
LEFT JOIN silver_payments p USING (order_id)
GROUP BY order_id, total_amount
