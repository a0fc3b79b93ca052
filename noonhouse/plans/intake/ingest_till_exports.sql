-- Each data line with its typed values or its first fault.
WITH fields AS (
    SELECT export_line_id, list_transform(
        string_split(regexp_replace(raw_text, '\r\z', ''), ';'), lambda part: trim(part, ' ')) AS f
    FROM till_exports WHERE raw_text IS NULL OR NOT starts_with(raw_text, '#')
), judged AS (
    SELECT *, try_strptime(f[2] || ' ' || lpad(f[3], 6, '0'), '%Y%m%d %H%M%S') AS sold_at, CASE
        WHEN f IS NULL OR len(f) <> 7 THEN 'fields'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{0,18}')
            AND regexp_full_match(f[5], '[0-9]{1,18}')) THEN 'id'
        WHEN NOT (regexp_full_match(f[2], '[0-9]{8}') AND f[2] >= '19000101'
            AND regexp_full_match(f[3], '[0-9]{1,6}') AND sold_at IS NOT NULL) THEN 'time'
        WHEN NOT (regexp_full_match(f[6], '-?[0-9]{1,9}')
            AND regexp_full_match(f[7], '[0-9]{1,8}([.,][0-9]{1,2})?')) THEN 'number'
        END AS reason
    FROM fields
)
SELECT export_line_id, reason FROM judged WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT export_line_id, f[1]::BIGINT AS ticket, sold_at, nullif(f[4], '')::BIGINT AS client_id,
    f[5]::BIGINT AS product_id, f[6]::INT AS quantity,
    replace(f[7], ',', '.')::DECIMAL(10, 2) AS unit_price
FROM judged WHERE reason IS NULL
