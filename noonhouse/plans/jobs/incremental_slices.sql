-- The orders between each complete run and its job's previous one.
WITH log AS (
    SELECT DISTINCT *, coalesce(error_number, 0) <> 0 OR coalesce(return_code, 0) <> 0 AS fails
    FROM step_outcomes
), slices AS (
    SELECT job_id, run_ts, lag(run_ts) OVER (PARTITION BY job_id ORDER BY run_ts) AS after_run
    FROM log GROUP BY job_id, run_ts
    HAVING bool_or(step_id = 3) AND NOT bool_or(fails AND step_id <= 3)
)
SELECT job_id, run_ts, after_run, count(order_id) AS order_count,
    coalesce(sum(amount_paid), 0)::DECIMAL(38, 2) AS paid_amount
FROM slices JOIN job_definitions j USING (job_id)
LEFT JOIN order_headers h ON h.store_code = j.store_code
    AND ordered_at >= coalesce(after_run, '-infinity') AND ordered_at < run_ts
GROUP BY ALL
