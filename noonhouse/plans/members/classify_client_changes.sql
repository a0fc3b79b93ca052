-- How each client differs between two snapshots.
WITH earlier AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL AND received_at < '2016-01-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
        AND NOT removed
), later AS (
    SELECT * FROM client_records
    WHERE client_id IS NOT NULL AND received_at < '2016-07-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
        AND NOT removed
), compared AS (
    SELECT client_id, a.record_id IS NULL AS is_new, b.record_id IS NULL AS is_absent,
        concat_ws(',',
            if(a.client_name IS DISTINCT FROM b.client_name, 'client_name', NULL),
            if(a.segment IS DISTINCT FROM b.segment, 'segment', NULL),
            if(a.nation_id IS DISTINCT FROM b.nation_id, 'nation_id', NULL),
            if(a.acct_balance IS DISTINCT FROM b.acct_balance, 'acct_balance', NULL)) AS differing
    FROM earlier a FULL JOIN later b USING (client_id)
)
SELECT client_id,
    CASE WHEN is_new THEN 'new' WHEN is_absent THEN 'absent'
        WHEN differing = '' THEN 'same' ELSE 'changed' END AS change_class,
    if(change_class = 'changed', differing, NULL) AS changed_columns
FROM compared
