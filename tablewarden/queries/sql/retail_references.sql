SELECT * FROM (VALUES
    ('raw_lineitem.l_orderkey', 'raw_orders.o_orderkey'),
    ('raw_lineitem.l_partkey', 'raw_partsupp.ps_partkey'),
    ('raw_orders.o_custkey', 'raw_customer.c_custkey'),
    ('raw_customer.c_nationkey', 'nation.n_nationkey')) AS links(child, parent)
