-- Stored rows per day before and after a range of days is reloaded.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
), marked AS (
    SELECT net, (ordered_at + INTERVAL 12 HOUR)::DATE AS run_date,
        run_date BETWEEN '2015-12-20' AND '2016-06-30' AS reloaded,
        greatest(received_at, header_received_at) < '2016-06-15 12:00' AS was_stored,
        if(reloaded, line_id NOT IN (SELECT line_id FROM line_corrections WHERE voided), was_stored)
            AS is_stored
    FROM sales
)
SELECT run_date, reloaded, count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (is_stored) AS rows_after,
    coalesce(sum(net) FILTER (is_stored), 0)::DECIMAL(38, 4) AS net_after
FROM marked WHERE was_stored OR is_stored GROUP BY ALL
