-- The ten best products of each region and year.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code
    FROM lines l JOIN order_headers h USING (order_id)
), clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), totals AS (
    SELECT coalesce(nullif(r.territory_name, ''), 'UNKNOWN') AS region_name,
        year(ordered_at)::INT AS sale_year, product_id,
        coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_amount
    FROM sales LEFT JOIN clients USING (client_id)
    LEFT JOIN territories n ON n.territory_id = nation_id
    LEFT JOIN territories r ON r.territory_id = n.parent_id
    WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT region_name, sale_year, (row_number() OVER best)::INT AS sales_rank, product_id, net_amount
FROM totals
WINDOW best AS (PARTITION BY region_name, sale_year ORDER BY net_amount DESC, product_id)
QUALIFY sales_rank <= 10
