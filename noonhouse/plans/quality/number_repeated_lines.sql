-- The place of each line among those with its order and line number.
SELECT line_id, order_id, line_number,
    (row_number() OVER (pair ORDER BY entered_at, line_id))::INT AS line_seq,
    count(*) OVER pair AS sharing_lines
FROM (SELECT DISTINCT * FROM order_lines) WINDOW pair AS (PARTITION BY order_id, line_number)
