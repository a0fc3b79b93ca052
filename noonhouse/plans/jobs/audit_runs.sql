-- The status of each run.
WITH log AS (
    SELECT DISTINCT *, coalesce(error_number, 0) <> 0 OR coalesce(return_code, 0) <> 0 AS fails
    FROM step_outcomes
), marked AS (
    SELECT *, min(step_id) FILTER (fails) OVER (PARTITION BY job_id, run_ts) AS first_failed_step,
        coalesce(step_id <= first_failed_step, true) AS executed
    FROM log
)
SELECT job_id, run_ts, if(first_failed_step IS NULL, 'succeeded', 'failed') AS status,
    first_failed_step, count(DISTINCT step_id) FILTER (executed) AS steps_executed,
    count(DISTINCT step_id) FILTER (NOT executed) AS steps_ignored,
    min(started_at) FILTER (executed) AS started_at, max(ended_at) FILTER (executed) AS ended_at
FROM marked GROUP BY job_id, run_ts, first_failed_step
