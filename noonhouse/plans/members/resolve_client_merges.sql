-- Walk back from every survivor; a client that is never reached is on or before a cycle.
WITH RECURSIVE clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), pointers AS (
    SELECT c.client_id, t.client_id AS target
    FROM clients c LEFT JOIN clients t ON t.client_id = c.merged_into AND t.client_id <> c.client_id
), reached AS (
    SELECT client_id, client_id AS survivor_id, 0 AS hops FROM pointers WHERE target IS NULL
    UNION ALL
    SELECT p.client_id, survivor_id, hops + 1
    FROM reached r JOIN pointers p ON p.target = r.client_id
)
SELECT client_id, survivor_id, hops, hops IS NULL AS in_cycle
FROM clients LEFT JOIN reached USING (client_id)
