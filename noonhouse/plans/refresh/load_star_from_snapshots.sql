-- Snapshot lines by segment, product type and year.
WITH lines AS (
    SELECT *, l_extendedprice * (1 - coalesce(l_discount, 0)) AS net FROM lineitem
)
SELECT coalesce(nullif(upper(trim(c_mktsegment, ' ')), ''), 'UNKNOWN') AS segment,
    coalesce(nullif(upper(trim(p_type, ' ')), ''), 'UNKNOWN') AS product_type,
    year(o_orderdate)::INT AS sale_year, count(*) AS line_count,
    coalesce(sum(net) FILTER (isfinite(net)), 0) AS net_amount
FROM lines JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
GROUP BY ALL
