-- The profile of every column of four feeds.
WITH cells AS (
    SELECT 'client_records' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM client_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product_records', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_headers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
    WHERE table_name IN ('client_records', 'product_records', 'order_headers', 'order_lines')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
