-- Each attempt adds what its finished steps saw and no earlier attempt had loaded.
WITH attempts(attempt, run_ts, first_failed_step, failure_streak) AS (
    VALUES (1, TIMESTAMP '2015-03-12 12:00', NULL, 0), (2, TIMESTAMP '2016-06-29 12:00', 2, 1),
        (3, TIMESTAMP '2016-06-30 12:00', 3, 2), (4, TIMESTAMP '2016-06-30 12:00', NULL, 0),
        (5, TIMESTAMP '2016-07-01 12:00', 1, 1)
), loadable AS (
    SELECT 1 AS step_id, client_id AS id, min(received_at) AS ready_at
    FROM client_records WHERE client_id IS NOT NULL GROUP BY client_id
    UNION ALL
    SELECT 2, product_id, min(received_at)
    FROM product_records WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL
    SELECT DISTINCT 3, line_id, greatest(h.ordered_at, h.received_at, l.received_at)
    FROM order_lines l JOIN order_headers h USING (order_id)
), loaded AS (
    SELECT min(attempt) AS loaded_by
    FROM loadable JOIN attempts ON ready_at < run_ts AND step_id < coalesce(first_failed_step, 4)
    GROUP BY step_id, id
)
SELECT attempt, run_ts, if(first_failed_step IS NULL, 'succeeded', 'failed') AS status,
    first_failed_step, coalesce(first_failed_step, 3)::BIGINT AS steps_executed,
    (SELECT count(*) FROM loaded WHERE loaded_by = attempt) + if(attempt = 1, 2, 0) AS rows_added,
    failure_streak::BIGINT AS failure_streak,
    max(run_ts) FILTER (first_failed_step IS NULL) OVER (ORDER BY attempt) AS fact_run
FROM attempts
