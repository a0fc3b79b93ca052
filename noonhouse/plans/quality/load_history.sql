-- Sales per due run with running totals.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), runs AS (
    SELECT date_trunc('day', ordered_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS due_run,
        count(*) AS line_count, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
    FROM sales GROUP BY ALL
)
SELECT *, sum(net_amount) OVER (ORDER BY due_run) AS running_net,
    date_diff('day', lag(due_run) OVER (ORDER BY due_run), due_run)::INT AS days_since_last
FROM runs
