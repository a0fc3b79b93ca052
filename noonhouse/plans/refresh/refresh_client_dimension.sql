-- The client dimension after three runs.
WITH runs AS (
    SELECT unnest(['2015-03-12 12:00', '2016-06-30 12:00', '2016-07-01 12:00'])::TIMESTAMP AS run_ts
), states AS (
    SELECT * FROM runs JOIN client_records ON received_at < run_ts
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, client_id ORDER BY changed_at DESC, record_id DESC) = 1
), described AS (
    SELECT run_ts, client_id,
        coalesce(nullif(trim(client_name, ' '), ''), 'UNKNOWN') AS client_name,
        coalesce(nullif(upper(trim(segment, ' ')), ''), 'UNKNOWN') AS segment,
        acct_balance,
        coalesce(nullif(n.territory_name, ''), 'UNKNOWN') AS nation_name,
        coalesce(nullif(r.territory_name, ''), 'UNKNOWN') AS region_name
    FROM states
    LEFT JOIN territories n ON n.territory_id = nation_id
    LEFT JOIN territories r ON r.territory_id = n.parent_id
), compared AS (
    SELECT *, (client_name, segment, acct_balance, nation_name, region_name) IS DISTINCT FROM
        lag((client_name, segment, acct_balance, nation_name, region_name))
        OVER (PARTITION BY client_id ORDER BY run_ts) AS changed
    FROM described
), members AS (
    SELECT *, min(run_ts) OVER member AS first_run,
        max(run_ts) FILTER (changed) OVER member AS load_run
    FROM compared WINDOW member AS (PARTITION BY client_id)
    QUALIFY run_ts = max(run_ts) OVER member
)
SELECT row_number() OVER (ORDER BY first_run, client_id) AS client_key, client_id,
    client_name, segment, acct_balance, nation_name, region_name, load_run
FROM members
UNION ALL
SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', NULL, 'UNKNOWN', 'UNKNOWN', min(run_ts) FROM runs
