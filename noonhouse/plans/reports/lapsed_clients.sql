-- Known clients whose last order was before 2016.
WITH clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT client_id, client_name FROM clients c
WHERE (SELECT max(ordered_at) FROM order_headers h WHERE h.client_id = c.client_id) < '2016-01-01'
