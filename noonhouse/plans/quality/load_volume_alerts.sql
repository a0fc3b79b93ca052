-- Runs whose volume is far from the store's last four same weekdays.
WITH arrivals AS (
    SELECT store_code, count(*) AS orders,
        date_trunc('day', received_at + INTERVAL 12 HOUR) + INTERVAL 12 HOUR AS run_ts
    FROM order_headers GROUP BY ALL
), noons AS (
    SELECT store_code, unnest(
        generate_series(min(run_ts), (SELECT max(run_ts) FROM arrivals), INTERVAL 1 DAY)) AS run_ts
    FROM arrivals GROUP BY store_code
), counts AS (
    SELECT store_code, run_ts, coalesce(orders, 0) AS order_count
    FROM noons LEFT JOIN arrivals USING (store_code, run_ts)
)
SELECT *, avg(order_count) OVER weeks AS baseline,
    if(order_count < baseline, 'low', 'high') AS alert
FROM counts
WINDOW weeks AS (PARTITION BY store_code, dayofweek(run_ts) ORDER BY run_ts
    ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER weeks = 4 AND baseline >= 1
    AND (order_count * 3 < baseline OR order_count > baseline * 3)
