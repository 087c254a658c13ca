SELECT o_orderkey, loaded_at, o_totalprice,
       count(*) OVER (PARTITION BY o_orderkey) - 1 AS dropped_rows
FROM raw_orders
WHERE o_orderkey IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY o_orderkey ORDER BY loaded_at DESC, o_totalprice DESC NULLS LAST) = 1
