-- The main report over what the last run has seen, with its corrections applied.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
), clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL AND received_at < '2016-07-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), products AS (
    SELECT * FROM product_records
    WHERE product_id IS NOT NULL AND received_at < '2016-07-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
), corrections AS (
    SELECT *, quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM line_corrections WHERE received_at < '2016-07-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY issued_at DESC, correction_id DESC) = 1
), labelled AS (
    SELECT order_id, year(ordered_at)::INT AS sale_year,
        if(correction_id IS NULL, s.quantity, c.quantity) AS quantity,
        if(correction_id IS NULL, s.net, c.net) AS net,
        coalesce(nullif(upper(trim(segment, ' ')), ''), 'UNKNOWN') AS segment,
        coalesce(nullif(upper(trim(product_type, ' ')), ''), 'UNKNOWN') AS product_type
    FROM sales s LEFT JOIN corrections c USING (line_id)
    LEFT JOIN clients USING (client_id) LEFT JOIN products USING (product_id)
    WHERE ready_at < '2016-07-01 12:00' AND voided IS NOT TRUE
)
SELECT segment, product_type, sale_year, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
FROM labelled GROUP BY ALL
