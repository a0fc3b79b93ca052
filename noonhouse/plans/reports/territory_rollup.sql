-- The business of each territory and all those below it.
WITH RECURSIVE clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), covered AS (
    SELECT territory_id AS top_id, territory_id AS below_id FROM territories
    UNION SELECT top_id, territory_id FROM covered JOIN territories ON parent_id = below_id
), business AS (
    SELECT * FROM order_headers JOIN clients USING (client_id)
)
SELECT top_id AS territory_id, count(DISTINCT below_id) AS territory_count,
    count(order_id) AS order_count, count(DISTINCT client_id) AS buyer_count,
    coalesce(sum(amount_paid), 0)::DECIMAL(38, 2) AS paid_amount
FROM covered LEFT JOIN business ON nation_id = below_id GROUP BY top_id
