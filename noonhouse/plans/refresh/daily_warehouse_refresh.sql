-- What each step of each run adds, holds and leaves in its table.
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
), records AS (
    SELECT 1 AS step_id, 'clients' AS step_name, client_id AS id, record_id, received_at
    FROM client_records
    UNION ALL SELECT 2, 'products', product_id, record_id, received_at FROM product_records
), totals AS (
    SELECT run_ts, s.step_id, s.step_name, count(DISTINCT id) + 1 AS rows_total,
        count(DISTINCT record_id) FILTER (id IS NULL) AS rows_held, 0 AS unknown_refs
    FROM runs JOIN (VALUES (1, 'clients'), (2, 'products')) s(step_id, step_name) ON true
    LEFT JOIN records r ON r.step_id = s.step_id AND received_at < run_ts
    GROUP BY ALL
    UNION ALL
    SELECT run_ts, 3, 'sales',
        (SELECT count(*) FROM sales WHERE ready_at < r.run_ts),
        (SELECT count(*) FROM lines WHERE received_at < r.run_ts)
            - (SELECT count(*) FROM sales WHERE ready_at < r.run_ts),
        (SELECT count(*)
         FROM loaded l LEFT JOIN clients c USING (client_id) LEFT JOIN products p USING (product_id)
         WHERE l.run_ts = r.run_ts
            AND (c.member_run <= l.run_ts AND p.member_run <= l.run_ts) IS NOT TRUE)
    FROM runs r
)
SELECT run_ts, step_id, step_name, 'succeeded' AS status,
    rows_total - lag(rows_total, 1, 0) OVER (PARTITION BY step_id ORDER BY run_ts) AS rows_added,
    rows_total, rows_held, unknown_refs
FROM totals
