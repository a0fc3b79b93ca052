-- Monthly net sales per store against the year before.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ordered_at)), max(ordered_at),
        INTERVAL 1 MONTH))::DATE AS sale_month
    FROM sales
), totals AS (
    SELECT store_code, sale_month,
        coalesce(sum(net) FILTER (date_trunc('month', ordered_at) = sale_month), 0)::DECIMAL(38, 4)
            AS net_amount
    FROM sales, months GROUP BY store_code, sale_month
)
SELECT *,
    sum(net_amount) OVER (PARTITION BY store_code, year(sale_month) ORDER BY sale_month) AS ytd_net,
    lag(net_amount, 12) OVER (PARTITION BY store_code ORDER BY sale_month) AS prior_year_net,
    CASE WHEN prior_year_net > 0 THEN net_amount::DOUBLE / prior_year_net END AS growth_ratio
FROM totals
