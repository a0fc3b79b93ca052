-- Executions, failures and durations per job and step.
WITH log AS (
    SELECT DISTINCT *, coalesce(error_number, 0) <> 0 OR coalesce(return_code, 0) <> 0 AS fails
    FROM step_outcomes
), marked AS (
    SELECT *, min(step_id) FILTER (fails) OVER (PARTITION BY job_id, run_ts) AS first_failed_step,
        coalesce(step_id <= first_failed_step, true) AS executed
    FROM log
)
SELECT job_id, step_id, count(*) FILTER (executed) AS executed_rows,
    count(*) FILTER (executed AND fails) AS failed_rows,
    count(*) FILTER (NOT executed) AS ignored_rows,
    max(run_ts) FILTER (executed AND NOT fails) AS last_success,
    median((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (executed AND NOT fails)
        AS median_seconds
FROM marked GROUP BY ALL
