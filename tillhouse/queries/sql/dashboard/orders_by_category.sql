SELECT category, count(DISTINCT order_id) AS order_count FROM described_lines GROUP BY ALL
