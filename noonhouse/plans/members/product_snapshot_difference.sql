-- The multiset difference between two states of the catalogue.
WITH earlier AS (
    SELECT * FROM product_records
    WHERE product_id IS NOT NULL AND received_at < '2016-06-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
        AND NOT removed
), later AS (
    SELECT * FROM product_records
    WHERE product_id IS NOT NULL AND received_at < '2016-07-01 12:00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
        AND NOT removed
), surplus AS (
    (SELECT brand, product_type, pack_size, 'before' AS side FROM earlier
     EXCEPT ALL SELECT brand, product_type, pack_size, 'before' FROM later)
    UNION ALL
    (SELECT brand, product_type, pack_size, 'after' FROM later
     EXCEPT ALL SELECT brand, product_type, pack_size, 'after' FROM earlier)
)
SELECT brand, product_type, pack_size, side, count(*) AS copies FROM surplus GROUP BY ALL
