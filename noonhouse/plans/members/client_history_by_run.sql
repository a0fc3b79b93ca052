-- One version for each run at which a client's state is new.
WITH runs AS (
    SELECT unnest(['2015-03-12 12:00', '2016-06-30 12:00', '2016-07-01 12:00'])::TIMESTAMP AS run_ts
), states AS (
    SELECT * FROM runs JOIN client_records ON received_at < run_ts
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, client_id ORDER BY changed_at DESC, record_id DESC) = 1
), cleaned AS (
    SELECT run_ts, client_id, nation_id,
        coalesce(nullif(upper(trim(segment, ' ')), ''), 'UNKNOWN') AS segment
    FROM states
), opened AS (
    SELECT * FROM cleaned
    QUALIFY (segment, nation_id) IS DISTINCT FROM
        lag((segment, nation_id)) OVER (PARTITION BY client_id ORDER BY run_ts)
)
SELECT row_number() OVER (ORDER BY run_ts, client_id) AS version_key, client_id,
    (row_number() OVER client)::INT AS version_no, segment, nation_id, run_ts AS valid_from,
    coalesce(lead(run_ts) OVER client, TIMESTAMP '9999-12-31') AS valid_to,
    lead(run_ts) OVER client IS NULL AS is_current
FROM opened WINDOW client AS (PARTITION BY client_id ORDER BY run_ts)
