-- Walk each run through its job, one step at a time.
WITH RECURSIVE log AS (
    SELECT DISTINCT *, coalesce(error_number, 0) <> 0 OR coalesce(return_code, 0) <> 0 AS fails
    FROM step_outcomes
), logged AS (
    SELECT job_id, run_ts, step_id, bool_or(fails) AS failed FROM log GROUP BY ALL
), defined AS (
    SELECT job_id, step_id, lead(step_id) OVER (PARTITION BY job_id ORDER BY step_id) AS next_step,
        if(count(DISTINCT [on_success_action]) = 1, min(on_success_action), NULL) AS on_success,
        if(count(DISTINCT [on_fail_action]) = 1, min(on_fail_action), NULL) AS on_failure
    FROM job_steps GROUP BY job_id, step_id
), walk AS (
    SELECT DISTINCT job_id, run_ts, start_step_id AS step_id
    FROM logged JOIN job_definitions USING (job_id)
    UNION ALL
    SELECT job_id, run_ts, next_step
    FROM walk JOIN logged USING (job_id, run_ts, step_id) JOIN defined USING (job_id, step_id)
    WHERE if(failed, on_failure, on_success) = 3
), path AS (
    SELECT job_id, run_ts, list(step_id) AS steps, max(step_id) AS last_step,
        arg_max(CASE if(failed, on_failure, on_success) WHEN 1 THEN 'succeeded' WHEN 2 THEN 'failed'
            WHEN 3 THEN if(next_step IS NULL, 'undefined', 'unfinished') ELSE 'undefined' END,
            step_id) AS outcome
    FROM walk JOIN logged USING (job_id, run_ts, step_id) LEFT JOIN defined USING (job_id, step_id)
    GROUP BY job_id, run_ts
), marked AS (
    SELECT *, coalesce(list_contains(steps, step_id), false) AS on_path
    FROM logged SEMI JOIN job_definitions USING (job_id) LEFT JOIN path USING (job_id, run_ts)
)
SELECT job_id, run_ts, coalesce(any_value(outcome), 'not_started') AS outcome,
    any_value(last_step) AS last_step, count(*) FILTER (on_path) AS steps_on_path,
    count(*) FILTER (NOT on_path) AS steps_off_path,
    coalesce(string_agg(step_id, ',' ORDER BY step_id) FILTER (NOT on_path), '') AS off_path_steps
FROM marked GROUP BY job_id, run_ts
