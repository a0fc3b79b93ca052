-- Everyone whom a client reaches over shared emails and phones.
WITH RECURSIVE clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), contacts AS (
    SELECT client_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM clients
    UNION ALL SELECT client_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM clients
), telling AS (
    SELECT * FROM contacts WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), links AS (
    SELECT a.client_id AS other, b.client_id AS neighbour
    FROM telling a JOIN telling b USING (kind, contact)
), reached AS (
    SELECT client_id, client_id AS other FROM clients
    UNION SELECT client_id, neighbour FROM reached JOIN links USING (other)
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY client_id
