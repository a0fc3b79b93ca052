-- Each sale counted on every day that it is open.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), shipments AS (
    SELECT *, try_strptime(ship_date::VARCHAR, '%Y%m%d')::DATE AS shipped,
        (SELECT max(ordered_at)::DATE + 1 FROM order_headers) AS after_last_day
    FROM sales WHERE ship_date BETWEEN 19000101 AND 99991231
), open_days AS (
    SELECT store_code, net, unnest(
        range(ordered_at::DATE, least(shipped, after_last_day), INTERVAL 1 DAY))::DATE AS day
    FROM shipments WHERE shipped IS NOT NULL
)
SELECT store_code, day AS snapshot_date, count(*) AS open_lines,
    coalesce(sum(net), 0)::DECIMAL(38, 4) AS open_net
FROM open_days GROUP BY ALL
