-- The status of each run once the whole log is in.
WITH log AS (
    SELECT DISTINCT *, coalesce(error_number, 0) <> 0 OR coalesce(return_code, 0) <> 0 AS fails
    FROM step_outcomes
), defined AS (
    SELECT job_id, list(step_id) AS step_ids FROM job_steps GROUP BY job_id
)
SELECT job_id, run_ts,
    CASE WHEN bool_or(fails) THEN 'failed'
        WHEN list_has_all(list(step_id), step_ids) THEN 'succeeded' ELSE 'open' END AS status,
    count(DISTINCT step_id) AS steps_seen, min(step_id) FILTER (fails) AS first_failed_step
FROM log LEFT JOIN defined USING (job_id) GROUP BY job_id, run_ts, step_ids
