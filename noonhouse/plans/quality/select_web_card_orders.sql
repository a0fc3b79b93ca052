-- Web orders that were paid by card.
SELECT order_id FROM order_headers WHERE channel = 'web' AND payment_code = 1
