-- The manifest of deliveries, from one pass over all of them.
WITH deliveries AS (
    SELECT file_name, received_at,
        count(*) FILTER (raw_text IS NULL OR NOT starts_with(raw_text, '#')) AS data_lines,
        nullif(regexp_extract(last(raw_text ORDER BY line_no, export_line_id),
            '\A#END;([0-9]{1,9})\r?\z', 1), '')::BIGINT AS declared_lines
    FROM till_exports GROUP BY file_name, received_at
), judged AS (
    SELECT *, CASE WHEN declared_lines IS DISTINCT FROM data_lines THEN 'incomplete'
        WHEN received_at = min(received_at) FILTER (declared_lines = data_lines)
            OVER (PARTITION BY file_name) THEN 'loaded'
        ELSE 'repeat' END AS status
    FROM deliveries
)
SELECT *, if(status = 'loaded', data_lines, 0) AS rows_staged FROM judged
