-- Orders whose lines and payment do not agree.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), totals AS (
    SELECT order_id, amount_paid, count(line_id) AS line_count,
        bool_or(quantity IS NULL OR unit_price IS NULL) AS unpriced,
        coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
    FROM order_headers LEFT JOIN lines USING (order_id) GROUP BY order_id, amount_paid
)
SELECT order_id,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN unpriced THEN 'unpriced'
        WHEN amount_paid IS NULL THEN 'no_payment'
        WHEN abs(amount_paid - net_amount) > 0.01 THEN 'mismatch' END AS problem,
    line_count, net_amount, (amount_paid - net_amount)::DECIMAL(38, 4) AS difference
FROM totals WHERE problem IS NOT NULL
