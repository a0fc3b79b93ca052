-- The rows that fail each check.
WITH counts AS (
    SELECT count(*) AS checked_rows, count(*) - count(DISTINCT line_id) AS repeated_line,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_headers)) AS no_header,
        count(*) FILTER (product_id IS NULL) AS null_product,
        count(*) FILTER (l.quantity IS NULL OR unit_price IS NULL) AS null_measure,
        count(*) FILTER (l.quantity <= 0) AS quantity,
        count(*) FILTER (unit_price < 0) AS price,
        count(*) FILTER (discount_rate NOT BETWEEN 0 AND 1) AS discount
    FROM order_lines l
)
SELECT check_name, bad_rows, checked_rows, bad_rows = 0 AS passed,
    max(bad_rows) OVER () = 0 AS gate_open
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE bad_rows)
