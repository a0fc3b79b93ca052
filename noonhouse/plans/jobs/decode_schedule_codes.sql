-- The start and end of each schedule.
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
)
SELECT schedule_id, start_date + start_time AS starts_at,
    CASE WHEN active_end_date <> 99991231 THEN end_date + end_time END AS ends_at,
    coalesce(active_end_date = 99991231, false) AS open_ended,
    (start_date IS NULL)::INT + (end_date IS NULL)::INT + (start_time IS NULL)::INT
        + (end_time IS NULL)::INT AS bad_codes
FROM schedules
