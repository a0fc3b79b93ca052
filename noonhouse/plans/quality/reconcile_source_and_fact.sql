-- Days and stores whose loaded sales differ from the corrected source.
WITH lines AS (
    SELECT DISTINCT *,
        quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM order_lines
), sales AS (
    SELECT l.*, h.client_id, h.ordered_at, h.store_code, h.received_at AS header_received_at,
        greatest(h.ordered_at, h.received_at, l.received_at) AS ready_at
    FROM lines l JOIN order_headers h USING (order_id)
), corrections AS (
    SELECT *, quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount_rate, 0)) AS net
    FROM line_corrections
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY issued_at DESC, correction_id DESC) = 1
), sides AS (
    SELECT ordered_at::DATE AS sale_date, store_code, voided IS NOT TRUE AS in_source,
        ready_at < '2016-07-01 12:00' AS in_fact, s.net AS loaded,
        if(correction_id IS NULL, s.net, c.net) AS corrected
    FROM sales s LEFT JOIN corrections c USING (line_id)
    WHERE ordered_at < '2016-07-01 12:00'
)
SELECT sale_date, store_code, count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (in_fact) AS fact_rows,
    coalesce(sum(corrected) FILTER (in_source), 0)::DECIMAL(38, 4) AS source_net,
    coalesce(sum(loaded) FILTER (in_fact), 0)::DECIMAL(38, 4) AS fact_net
FROM sides GROUP BY sale_date, store_code
HAVING source_rows <> fact_rows OR source_net <> fact_net
