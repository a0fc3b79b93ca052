-- The first run of each enabled job from a midnight on.
WITH schedules AS (
    SELECT *,
        CASE WHEN active_start_date BETWEEN 19000101 AND 99991231
            THEN try_strptime(active_start_date::VARCHAR, '%Y%m%d') END AS start_date,
        CASE WHEN active_end_date BETWEEN 19000101 AND 99991231
            THEN try_strptime(active_end_date::VARCHAR, '%Y%m%d') END AS end_date,
        CASE WHEN active_start_time BETWEEN 0 AND 235959
            AND active_start_time // 100 % 100 < 60 AND active_start_time % 100 < 60
            THEN to_hours(active_start_time // 10000) + to_minutes(active_start_time // 100 % 100)
                + to_seconds(active_start_time % 100) END AS start_time
    FROM job_schedules
), upcoming AS (
    SELECT *, greatest(date_diff('day', start_date, DATE '2016-07-02'), 0) AS days_past,
        (days_past + freq_interval - 1) // freq_interval * freq_interval AS day
    FROM schedules
    WHERE enabled = 1 AND freq_type = 4 AND freq_subday_type = 1 AND freq_interval >= 1
)
SELECT j.job_id, min(start_date + to_days(day::INT) + start_time) AS next_run
FROM job_definitions j
LEFT JOIN upcoming u ON u.job_id = j.job_id AND day <= date_diff('day', start_date, end_date)
WHERE j.enabled = 1 GROUP BY j.job_id
