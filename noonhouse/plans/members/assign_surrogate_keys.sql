-- Dense client keys in the order of load and id.
WITH clients AS (
    SELECT client_id, if(min(received_at) < '2016-01-01 12:00', 1, 2) AS load_no
    FROM client_records WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT client_id, row_number() OVER (ORDER BY load_no, client_id) AS client_key, load_no
FROM clients
