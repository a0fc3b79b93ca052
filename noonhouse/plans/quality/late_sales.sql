-- Sales that are loaded after the run they belong to.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
)
SELECT line_id,
    greatest(date_trunc('day', ordered_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR,
        TIMESTAMP '2015-03-12 12:00') AS due_run,
    greatest(date_trunc('day', ready_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR,
        TIMESTAMP '2015-03-12 12:00') AS load_run,
    date_diff('day', due_run, load_run)::INT AS runs_late,
    CASE WHEN least(received_at, header_received_at) >= due_run THEN 'both'
        WHEN header_received_at >= due_run THEN 'header' ELSE 'line' END AS late_side,
    net::DECIMAL(38, 4) AS net_amount
FROM sales WHERE load_run > due_run
