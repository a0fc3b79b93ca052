-- Prices charged against the list price in force.
WITH versions AS (
    SELECT * FROM product_records
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY record_id DESC) = 1
)
SELECT l.product_id, count(*) AS line_count,
    count(*) FILTER (retail_price IS NULL) AS unpriced_lines,
    count(*) FILTER (unit_price < retail_price) AS below_list,
    count(*) FILTER (unit_price > retail_price) AS above_list,
    coalesce(sum(quantity::DECIMAL(20, 0) * (unit_price - retail_price)), 0)::DECIMAL(38, 2)
        AS variance_amount
FROM (SELECT DISTINCT * FROM order_lines) l
ASOF LEFT JOIN versions v ON v.product_id = l.product_id AND l.entered_at >= v.changed_at
WHERE l.product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ALL
