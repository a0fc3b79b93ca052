-- Failed runs grouped by the next successful run of their job.
WITH log AS (
    SELECT DISTINCT *, coalesce(error_number, 0) <> 0 OR coalesce(return_code, 0) <> 0 AS fails
    FROM step_outcomes
), runs AS (
    SELECT job_id, run_ts, bool_or(fails) AS failed FROM log GROUP BY ALL
), ahead AS (
    SELECT *, min(run_ts) FILTER (NOT failed) OVER (PARTITION BY job_id ORDER BY run_ts DESC)
        AS recovered_run
    FROM runs
)
SELECT job_id, min(run_ts) AS first_run, max(run_ts) AS last_run, count(*) AS failed_runs,
    recovered_run
FROM ahead WHERE failed GROUP BY job_id, recovered_run
