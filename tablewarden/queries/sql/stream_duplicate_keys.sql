SELECT o_orderkey, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(DISTINCT o_totalprice) > 1 AS price_conflict
FROM raw_orders
WHERE o_orderkey IS NOT NULL
GROUP BY o_orderkey
HAVING row_count > 1
