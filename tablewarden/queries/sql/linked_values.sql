SELECT 'raw_lineitem.l_orderkey' AS name, l_orderkey AS value, loaded_at FROM raw_lineitem
UNION ALL SELECT 'raw_lineitem.l_partkey', l_partkey, loaded_at FROM raw_lineitem
UNION ALL SELECT 'raw_lineitem.l_suppkey', l_suppkey, loaded_at FROM raw_lineitem
UNION ALL SELECT 'raw_orders.o_orderkey', o_orderkey, loaded_at FROM raw_orders
UNION ALL SELECT 'raw_orders.o_custkey', o_custkey, loaded_at FROM raw_orders
UNION ALL SELECT 'raw_customer.c_custkey', c_custkey, loaded_at FROM raw_customer
UNION ALL SELECT 'raw_customer.c_nationkey', c_nationkey, loaded_at FROM raw_customer
UNION ALL SELECT 'raw_partsupp.ps_partkey', ps_partkey, loaded_at FROM raw_partsupp
UNION ALL SELECT 'raw_partsupp.ps_suppkey', ps_suppkey, loaded_at FROM raw_partsupp
UNION ALL SELECT 'nation.n_nationkey', n_nationkey, NULL FROM nation
UNION ALL SELECT 'nation.n_regionkey', n_regionkey, NULL FROM nation
UNION ALL SELECT 'region.r_regionkey', r_regionkey, NULL FROM region
