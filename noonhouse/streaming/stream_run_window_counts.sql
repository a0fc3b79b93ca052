-- Orders per store and noon-to-noon window.
SELECT date_trunc('day', ordered_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS run_ts, store_code,
    count(*) AS order_count, coalesce(sum(amount_paid), 0)::DECIMAL(38, 2) AS paid_amount,
    count(*) FILTER (
        received_at >= date_trunc('day', ordered_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR
    ) AS late_orders
FROM order_headers GROUP BY run_ts, store_code
