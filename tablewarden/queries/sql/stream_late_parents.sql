SELECT l_orderkey, count(*) AS stranded_lines, min(loaded_at) AS first_line_at, order_loaded_at
FROM raw_lineitem
LEFT JOIN (SELECT o_orderkey, min(loaded_at) AS order_loaded_at FROM raw_orders GROUP BY o_orderkey)
  ON o_orderkey = l_orderkey
WHERE l_orderkey IS NOT NULL
  AND (order_loaded_at IS NULL OR order_loaded_at > loaded_at + INTERVAL 24 HOUR)
GROUP BY l_orderkey, order_loaded_at
