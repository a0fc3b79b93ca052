-- The sales fact after three runs, keyed to the members that each loading run had.
WITH runs AS (
    SELECT unnest(['2015-03-12 12:00', '2016-06-30 12:00', '2016-07-01 12:00'])::TIMESTAMP AS run_ts
), lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
), loaded AS (
    SELECT * FROM sales JOIN runs ON ready_at < run_ts
    QUALIFY run_ts = min(run_ts) OVER (PARTITION BY line_id)
), clients AS (
    SELECT client_id, min(run_ts) AS member_run,
        row_number() OVER (ORDER BY min(run_ts), client_id) AS client_key
    FROM runs JOIN client_records ON received_at < run_ts
    WHERE client_id IS NOT NULL GROUP BY client_id
), products AS (
    SELECT product_id, min(run_ts) AS member_run,
        row_number() OVER (ORDER BY min(run_ts), product_id) AS product_key
    FROM runs JOIN product_records ON received_at < run_ts
    WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT line_id, order_id, coalesce(client_key, -1) AS client_key,
    coalesce(product_key, -1) AS product_key, c.client_id, p.product_id,
    strftime(ordered_at, '%Y%m%d')::INT AS date_key, quantity,
    (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 4) AS gross_amount,
    (gross_amount - net)::DECIMAL(38, 4) AS discount_amount, net::DECIMAL(38, 4) AS net_amount,
    date_trunc('day', ordered_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS due_run,
    run_ts AS load_run
FROM loaded l
LEFT JOIN clients c ON c.client_id = l.client_id AND c.member_run <= run_ts
LEFT JOIN products p ON p.product_id = l.product_id AND p.member_run <= run_ts
