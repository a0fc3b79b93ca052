-- The latest record of each client. Keys follow the third of the feed that first had it.
WITH clients AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
), span AS (
    SELECT epoch_us(min(received_at)) AS earliest, epoch_us(max(received_at)) AS latest
    FROM client_records
), arrivals AS (
    SELECT client_id,
        least(min(3 * (epoch_us(received_at) - earliest) // greatest(latest - earliest, 1)), 2)
            AS delivery
    FROM client_records, span GROUP BY client_id
)
SELECT row_number() OVER (ORDER BY delivery, client_id) AS client_key, client_id, record_id,
    changed_at, removed, coalesce(nullif(upper(trim(segment, ' ')), ''), 'UNKNOWN') AS segment,
    acct_balance
FROM clients JOIN arrivals USING (client_id)
