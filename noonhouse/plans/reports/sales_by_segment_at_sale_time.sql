-- Sales by the client's segment then and now.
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
), versions AS (
    SELECT * FROM client_records
    QUALIFY row_number() OVER (PARTITION BY client_id, changed_at ORDER BY record_id DESC) = 1
)
SELECT coalesce(nullif(upper(trim(v.segment, ' ')), ''), 'UNKNOWN') AS segment_then,
    coalesce(nullif(upper(trim(c.segment, ' ')), ''), 'UNKNOWN') AS segment_now,
    count(*) AS line_count, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
FROM sales s
ASOF LEFT JOIN versions v ON v.client_id = s.client_id AND s.ordered_at >= v.changed_at
LEFT JOIN clients c ON c.client_id = s.client_id
GROUP BY ALL
