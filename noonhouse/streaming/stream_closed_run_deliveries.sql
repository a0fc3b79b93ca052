-- What was delivered for each run; it is closed if the feed ends an hour or more after it.
WITH lines AS (
    SELECT *, count(*) AS copies,
        date_trunc('day', received_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS run_ts,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines GROUP BY ALL
)
SELECT run_ts, run_ts <= (SELECT max(received_at) - INTERVAL 1 HOUR FROM order_lines) AS closed,
    count(*) AS line_count, sum(copies - 1)::BIGINT AS repeated_rows,
    coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount, 0::BIGINT AS late_lines
FROM lines GROUP BY run_ts
