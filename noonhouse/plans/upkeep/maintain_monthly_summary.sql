-- The monthly summary computed from scratch.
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
)
SELECT date_trunc('month', ordered_at)::DATE AS sale_month, store_code, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount,
    max(run_ts) AS updated_run
FROM loaded GROUP BY ALL
