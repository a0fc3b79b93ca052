-- The product dimension after three runs.
WITH runs AS (
    SELECT unnest(['2015-03-12 12:00', '2016-06-30 12:00', '2016-07-01 12:00'])::TIMESTAMP AS run_ts
), states AS (
    SELECT * FROM runs JOIN product_records ON received_at < run_ts
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, product_id ORDER BY changed_at DESC, record_id DESC) = 1
), described AS (
    SELECT run_ts, product_id,
        coalesce(nullif(trim(product_name, ' '), ''), 'UNKNOWN') AS product_name,
        coalesce(nullif(upper(trim(brand, ' ')), ''), 'UNKNOWN') AS brand,
        coalesce(nullif(upper(trim(product_type, ' ')), ''), 'UNKNOWN') AS product_type,
        pack_size, retail_price
    FROM states
), compared AS (
    SELECT *, (product_name, brand, product_type, pack_size, retail_price) IS DISTINCT FROM
        lag((product_name, brand, product_type, pack_size, retail_price))
        OVER (PARTITION BY product_id ORDER BY run_ts) AS changed
    FROM described
), members AS (
    SELECT *, min(run_ts) OVER member AS first_run,
        max(run_ts) FILTER (changed) OVER member AS load_run
    FROM compared WINDOW member AS (PARTITION BY product_id)
    QUALIFY run_ts = max(run_ts) OVER member
)
SELECT row_number() OVER (ORDER BY first_run, product_id) AS product_key, product_id,
    product_name, brand, product_type, pack_size, retail_price, load_run
FROM members
UNION ALL
SELECT -1, NULL, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', NULL, NULL, min(run_ts) FROM runs
