WITH resolved AS (
    SELECT l_partkey, l_suppkey,
           EXISTS (FROM raw_partsupp WHERE ps_partkey = l_partkey AND ps_suppkey = l_suppkey) AS has_pair,
           EXISTS (FROM raw_partsupp WHERE ps_partkey = l_partkey) AS has_part,
           EXISTS (FROM raw_partsupp WHERE ps_suppkey = l_suppkey) AS has_supplier
    FROM raw_lineitem
)
SELECT CASE WHEN l_partkey IS NULL OR l_suppkey IS NULL THEN 'null_key'
            WHEN has_pair THEN 'matched'
            WHEN has_part AND has_supplier THEN 'pair_missing'
            WHEN has_supplier THEN 'part_missing'
            WHEN has_part THEN 'supplier_missing'
            ELSE 'both_missing' END AS status,
       count(*) AS line_count, count(DISTINCT [l_partkey, l_suppkey]) AS pair_count
FROM resolved
GROUP BY ALL
