-- Ids that sales name but no feed has.
WITH lines AS (
    SELECT DISTINCT * FROM order_lines
), orphans AS (
    SELECT 'client' AS missing_kind, client_id AS missing_id, received_at
    FROM order_headers ANTI JOIN client_records USING (client_id)
    UNION ALL SELECT 'product', product_id, received_at
    FROM lines ANTI JOIN product_records USING (product_id)
    UNION ALL SELECT 'header', order_id, received_at
    FROM lines ANTI JOIN order_headers USING (order_id)
)
SELECT missing_kind, missing_id, count(*) AS row_count, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM orphans GROUP BY ALL
