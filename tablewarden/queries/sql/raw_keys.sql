SELECT 'raw_customer' AS table_name, c_custkey::VARCHAR AS key_text,
       to_json(struct_pack(*COLUMNS('^c_'))) AS content, loaded_at
FROM raw_customer
UNION ALL
SELECT 'raw_orders', o_orderkey::VARCHAR, to_json(struct_pack(*COLUMNS('^o_'))), loaded_at
FROM raw_orders
UNION ALL
SELECT 'raw_lineitem', l_orderkey || ',' || l_linenumber, to_json(struct_pack(*COLUMNS('^l_'))), loaded_at
FROM raw_lineitem
UNION ALL
SELECT 'raw_partsupp', ps_partkey || ',' || ps_suppkey, to_json(struct_pack(*COLUMNS('^ps_'))), loaded_at
FROM raw_partsupp
