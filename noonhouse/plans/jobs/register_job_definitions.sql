-- Which jobs are registered, and what is stored for each.
WITH schedules AS (
    SELECT *,
        CASE WHEN active_start_date BETWEEN 19000101 AND 99991231
            THEN try_strptime(active_start_date::VARCHAR, '%Y%m%d') END AS start_date,
        CASE WHEN active_end_date BETWEEN 19000101 AND 99991231
            THEN try_strptime(active_end_date::VARCHAR, '%Y%m%d') END AS end_date,
        CASE WHEN active_start_time BETWEEN 0 AND 235959
            AND active_start_time // 100 % 100 < 60 AND active_start_time % 100 < 60
            THEN to_hours(active_start_time // 10000) + to_minutes(active_start_time // 100 % 100)
                + to_seconds(active_start_time % 100) END AS start_time,
        CASE WHEN active_end_time BETWEEN 0 AND 235959
            AND active_end_time // 100 % 100 < 60 AND active_end_time % 100 < 60
            THEN to_hours(active_end_time // 10000) + to_minutes(active_end_time // 100 % 100)
                + to_seconds(active_end_time % 100) END AS end_time
    FROM job_schedules
), judged AS (
    SELECT *, CASE
        WHEN coalesce(trim(job_name, ' '), '') = '' THEN 'name'
        WHEN (SELECT count(*) = 0 OR count(*) > count(DISTINCT step_id) OR count(*) > count(*)
                FILTER (on_success_action BETWEEN 1 AND 3 AND on_fail_action BETWEEN 1 AND 3)
              FROM job_steps s WHERE s.job_id = j.job_id) THEN 'steps'
        WHEN NOT EXISTS (SELECT 1 FROM job_steps s
            WHERE s.job_id = j.job_id AND step_id = start_step_id) THEN 'start'
        WHEN EXISTS (SELECT 1 FROM schedules s WHERE s.job_id = j.job_id
            AND (start_date + start_time IS NULL OR end_date + end_time IS NULL)) THEN 'schedule'
        END AS reason
    FROM job_definitions j
)
SELECT job_id, reason IS NULL AS registered, reason,
    (SELECT count(*) FROM job_steps s WHERE s.job_id = j.job_id AND reason IS NULL)
        AS steps_written,
    (SELECT count(*) FROM schedules s WHERE s.job_id = j.job_id AND reason IS NULL)
        AS schedules_written,
    reason IS NULL AND category_name IS NOT NULL AND category_name NOT IN (
        SELECT category_name FROM job_categories WHERE category_class = 1) AS new_category
FROM judged j
