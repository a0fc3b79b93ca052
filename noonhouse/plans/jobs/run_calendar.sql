-- Every due moment before the horizon.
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
), bounds AS (
    SELECT TIMESTAMP '2016-07-02' AS horizon
), days AS (
    SELECT *, unnest(range(0, date_diff('day', start_date, least(end_date, horizon)) + 1)) AS day
    FROM schedules, bounds
    WHERE enabled = 1 AND freq_type = 4 AND freq_subday_type = 1 AND freq_interval >= 1
        AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_time IS NOT NULL
)
SELECT schedule_id, job_id, start_date + to_days(day::INT) + start_time AS run_ts,
    (day // freq_interval + 1)::INT AS run_no
FROM days WHERE day % freq_interval = 0 AND run_ts < horizon
