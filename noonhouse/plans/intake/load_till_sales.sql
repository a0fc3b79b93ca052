-- The well-formed lines of each file's first whole delivery, under the first run after it.
WITH whole AS (
    SELECT file_name, received_at FROM till_exports GROUP BY file_name, received_at
    HAVING count(*) FILTER (raw_text IS NULL OR NOT starts_with(raw_text, '#'))
        = nullif(regexp_extract(last(raw_text ORDER BY line_no, export_line_id),
            '\A#END;([0-9]{1,9})\r?\z', 1), '')::BIGINT
), runs(run_ts) AS (
    VALUES (TIMESTAMP '2015-03-12 12:00'), (TIMESTAMP '2016-01-01 12:00'),
        (TIMESTAMP '2016-07-01 12:00')
), loaded AS (
    SELECT file_name, min(received_at) AS received_at, min(run_ts) AS load_run
    FROM whole JOIN runs ON received_at < run_ts GROUP BY file_name
), fields AS (
    SELECT export_line_id, load_run, list_transform(
        string_split(regexp_replace(raw_text, '\r\z', ''), ';'), lambda part: trim(part, ' ')) AS f
    FROM till_exports JOIN loaded USING (file_name, received_at)
), sound AS MATERIALIZED (
    SELECT * FROM fields
    WHERE regexp_full_match(array_to_string(f, ';'),
            '\d{1,18};\d{8};\d{1,6};\d{0,18};\d{1,18};-?\d{1,9};\d{1,8}([.,]\d{1,2})?')
        AND f[2] >= '19000101'
        AND try_strptime(f[2] || ' ' || lpad(f[3], 6, '0'), '%Y%m%d %H%M%S') IS NOT NULL
)
SELECT export_line_id, f[1]::BIGINT AS ticket,
    (SELECT min(client_id) FROM client_records
        WHERE client_id = nullif(f[4], '')::BIGINT AND received_at < load_run) AS client_id,
    (SELECT min(product_id) FROM product_records
        WHERE product_id = f[5]::BIGINT AND received_at < load_run) AS product_id,
    f[2]::INT AS date_key, f[6]::INT AS quantity,
    (f[6]::DECIMAL(20, 0) * replace(f[7], ',', '.')::DECIMAL(10, 2))::DECIMAL(38, 4) AS net_amount,
    load_run
FROM sound
