-- Every line once, with its route.
SELECT DISTINCT line_id, order_id, entered_at,
    if(received_at > entered_at + INTERVAL 24 HOUR, 'late', 'accepted') AS route
FROM order_lines
