-- After each attempt, a step's table holds what its last successful run saw.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
), attempts(attempt, step_id, status, caught_up) AS (
    VALUES (0, 1, 'succeeded', false), (0, 2, 'succeeded', false), (0, 3, 'succeeded', false),
        (1, 1, 'succeeded', true), (1, 2, 'failed', false), (1, 3, 'skipped', false),
        (2, 1, 'succeeded', true), (2, 2, 'succeeded', true), (2, 3, 'failed', false),
        (3, 1, 'succeeded', true), (3, 2, 'succeeded', true), (3, 3, 'succeeded', true),
        (4, 1, 'succeeded', true), (4, 2, 'succeeded', true), (4, 3, 'succeeded', true)
), steps AS (
    SELECT *, if(caught_up, TIMESTAMP '2016-07-01 12:00', TIMESTAMP '2015-03-12 12:00') AS run_ts
    FROM attempts
)
SELECT attempt, step_id, status, CASE step_id
    WHEN 1 THEN 1 + (
        SELECT count(DISTINCT client_id) FROM client_records WHERE received_at < run_ts)
    WHEN 2 THEN 1 + (
        SELECT count(DISTINCT product_id) FROM product_records WHERE received_at < run_ts)
    ELSE (SELECT count(*) FROM sales WHERE ready_at < run_ts) END AS rows_visible
FROM steps
