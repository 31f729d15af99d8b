SELECT row_number() OVER (ORDER BY units DESC, product_name NULLS LAST)::INT AS sales_rank, product_name, units
FROM (SELECT product_name, sum(quantity)::BIGINT AS units FROM described_lines GROUP BY ALL)
QUALIFY sales_rank <= 10
