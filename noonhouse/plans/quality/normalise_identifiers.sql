-- Every identifier as dashed text and as bytes.
WITH texts AS (
    SELECT 'order' AS origin, order_id AS owner_id, trim(order_uid, ' ') AS uid FROM order_headers
    UNION ALL SELECT 'schedule', schedule_id, trim(schedule_uid, ' ') FROM job_schedules
    UNION ALL SELECT 'job', job_id, hex(job_uid) FROM job_definitions
), judged AS (
    SELECT *, regexp_full_match(uid, '[0-9a-fA-F]{32}')
        OR regexp_full_match(uid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') AS valid
    FROM texts WHERE uid IS NOT NULL
)
SELECT origin, owner_id, valid, CASE WHEN valid THEN uid::UUID::VARCHAR END AS uid_text,
    unhex(replace(uid_text, '-', '')) AS uid_bytes
FROM judged
