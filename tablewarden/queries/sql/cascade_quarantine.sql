WITH customers AS (
    SELECT c_custkey, CASE
        WHEN c_custkey IS NULL THEN 'missing_key'
        WHEN c_nationkey IS NULL OR EXISTS (FROM nation WHERE n_nationkey = c_nationkey) THEN 'kept'
        ELSE 'orphan' END AS status
    FROM raw_customer
), placed AS (
    SELECT o_orderkey, CASE
        WHEN o_orderkey IS NULL THEN 'missing_key'
        WHEN o_custkey IS NULL
             OR EXISTS (FROM customers c WHERE c_custkey = o_custkey AND c.status = 'kept') THEN 'kept'
        WHEN EXISTS (FROM customers WHERE c_custkey = o_custkey) THEN 'parent_rejected'
        ELSE 'orphan' END AS status
    FROM raw_orders
), lines AS (
    SELECT CASE
        WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'missing_key'
        WHEN EXISTS (FROM placed p WHERE o_orderkey = l_orderkey AND p.status = 'kept') THEN 'kept'
        WHEN EXISTS (FROM placed WHERE o_orderkey = l_orderkey) THEN 'parent_rejected'
        ELSE 'orphan' END AS status
    FROM raw_lineitem
)
SELECT 'raw_customer' AS table_name, status, count(*) AS row_count FROM customers GROUP BY status
UNION ALL SELECT 'raw_orders', status, count(*) FROM placed GROUP BY status
UNION ALL SELECT 'raw_lineitem', status, count(*) FROM lines GROUP BY status
