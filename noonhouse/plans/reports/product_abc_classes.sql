-- Products ranked and classed by their share of net sales.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), totals AS (
    SELECT product_id, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
    FROM (SELECT product_id, net FROM sales UNION ALL SELECT product_id, 0 FROM product_records)
    WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT *, row_number() OVER best AS sales_rank, sum(net_amount) OVER best AS running_net,
    CASE WHEN (running_net - net_amount) * 100 < sum(net_amount) OVER () * 80 THEN 'A'
        WHEN (running_net - net_amount) * 100 < sum(net_amount) OVER () * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM totals WHERE net_amount > 0 WINDOW best AS (ORDER BY net_amount DESC, product_id)
UNION ALL SELECT *, NULL, NULL, 'N' FROM totals WHERE net_amount <= 0
