-- Periods of constant list price.
WITH versions AS (
    SELECT * FROM product_records WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM versions WINDOW product AS (PARTITION BY product_id ORDER BY changed_at)
    QUALIFY row_number() OVER product = 1
        OR retail_price IS DISTINCT FROM lag(retail_price) OVER product
)
SELECT product_id, (row_number() OVER product)::INT AS period_no, retail_price,
    changed_at AS valid_from,
    coalesce(lead(changed_at) OVER product, TIMESTAMP '9999-12-31') AS valid_to
FROM changes WINDOW product AS (PARTITION BY product_id ORDER BY changed_at)
