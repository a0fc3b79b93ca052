-- Recency, frequency and value of each client, in fifths.
WITH clients AS (
    SELECT client_id, max(ordered_at) AS last_order, count(*) AS order_count,
        coalesce(sum(amount_paid), 0)::DECIMAL(38, 2) AS paid_amount
    FROM order_headers WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_amount) - 1) // count(*) OVER ())::INT AS value_score
FROM clients
