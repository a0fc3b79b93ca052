-- Sales by segment, product type and year.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), products AS (
    SELECT * FROM product_records
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
), labelled AS (
    SELECT order_id, client_id, quantity, net, year(ordered_at)::INT AS sale_year,
        coalesce(nullif(upper(trim(segment, ' ')), ''), 'UNKNOWN') AS segment,
        coalesce(nullif(upper(trim(product_type, ' ')), ''), 'UNKNOWN') AS product_type
    FROM sales LEFT JOIN clients USING (client_id) LEFT JOIN products USING (product_id)
)
SELECT segment, product_type, sale_year, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
FROM labelled GROUP BY ALL
