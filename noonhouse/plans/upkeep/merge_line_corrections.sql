-- The sales under their latest corrections.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), corrections AS (
    SELECT *, quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM line_corrections
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT line_id, correction_id,
    if(correction_id IS NULL, s.quantity, c.quantity) AS quantity,
    if(correction_id IS NULL, s.unit_price, c.unit_price) AS unit_price,
    if(correction_id IS NULL, s.net, c.net)::DECIMAL(38, 4) AS net_amount
FROM sales s LEFT JOIN corrections c USING (line_id)
WHERE voided IS NOT TRUE
