-- Each job with its sorted list of steps, live against offered; the second pass changes nothing.
WITH live AS (
    SELECT job_id, j AS job,
        (SELECT coalesce(list(s ORDER BY s), []) FROM job_steps s WHERE s.job_id = j.job_id) AS steps
    FROM job_definitions j
), offered AS (
    SELECT job_id, j AS job,
        (SELECT coalesce(list(s ORDER BY s), []) FROM trial_steps s WHERE s.job_id = j.job_id) steps,
        coalesce(trim(job_name, ' ') <> '' AND (
            SELECT count(*) = count(DISTINCT step_id) AND list_contains(list(step_id), start_step_id)
                AND count(*) = count_if(on_success_action IN (1, 2, 3) AND on_fail_action IN (1, 2, 3))
            FROM trial_steps s WHERE s.job_id = j.job_id), false) AS sound
    FROM trial_jobs j
), judged AS (
    SELECT job_id, sound, if(sound, o.job, l.job) AS job, if(sound, o.steps, l.steps) AS steps, CASE
        WHEN sound IS NULL THEN 'kept' WHEN NOT sound THEN 'refused' WHEN l.job IS NULL THEN 'added'
        WHEN l.job IS NOT DISTINCT FROM o.job AND l.steps IS NOT DISTINCT FROM o.steps
            THEN 'unchanged'
        ELSE 'updated' END AS first_outcome
    FROM live l FULL JOIN offered o USING (job_id)
)
SELECT pass_no, job_id, if(pass_no = 2 AND sound, 'unchanged', first_outcome) AS outcome,
    job.job_name, job.enabled, job.start_step_id, len(steps) AS step_count
FROM judged, (VALUES (1), (2)) passes(pass_no)
