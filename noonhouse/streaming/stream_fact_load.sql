-- Every sale once, keyed to the complete dimensions.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), clients AS (
    SELECT client_id, row_number() OVER (ORDER BY client_id) AS client_key
    FROM client_records WHERE client_id IS NOT NULL GROUP BY client_id
), products AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key
    FROM product_records WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT line_id, order_id, coalesce(client_key, -1) AS client_key,
    coalesce(product_key, -1) AS product_key, c.client_id, p.product_id,
    strftime(ordered_at, '%Y%m%d')::INT AS date_key,
    date_trunc('day', ordered_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS due_run,
    net::DECIMAL(38, 4) AS net_amount
FROM sales s
LEFT JOIN clients c ON c.client_id = s.client_id
LEFT JOIN products p ON p.product_id = s.product_id
