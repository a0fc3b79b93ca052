-- Every line once, with its header if both came within a day of each other.
SELECT DISTINCT line_id, l.order_id, h.order_id IS NOT NULL AS matched, client_id, ordered_at
FROM order_lines l LEFT JOIN order_headers h ON h.order_id = l.order_id
    AND h.received_at BETWEEN l.received_at - INTERVAL 24 HOUR AND l.received_at + INTERVAL 24 HOUR
