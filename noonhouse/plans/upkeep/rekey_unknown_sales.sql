-- The sales whose client or product became a member after they were loaded.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
), arrivals AS (
    SELECT 'client' AS dimension, client_id AS member_id, min(received_at) AS first_at
    FROM client_records GROUP BY ALL
    UNION ALL SELECT 'product', product_id, min(received_at) FROM product_records GROUP BY ALL
), named AS (
    SELECT line_id, ready_at, 'client' AS dimension, client_id AS member_id FROM sales
    UNION ALL SELECT line_id, ready_at, 'product', product_id FROM sales
)
SELECT line_id, dimension, member_id,
    greatest(date_trunc('day', ready_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR,
        TIMESTAMP '2015-03-12 12:00') AS load_run,
    greatest(date_trunc('day', first_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR,
        TIMESTAMP '2015-03-12 12:00') AS member_run
FROM named JOIN arrivals USING (dimension, member_id)
WHERE member_run > load_run
