SELECT * FROM (
    SELECT o_orderkey, o_custkey, loaded_at, concat_ws(',',
        if(o_orderkey IS NULL, 'missing_key', NULL),
        if(o_custkey IS NOT NULL AND NOT EXISTS (FROM raw_customer WHERE c_custkey = o_custkey),
           'orphan_customer', NULL),
        if(o_orderstatus NOT IN ('O', 'F', 'P'), 'bad_status', NULL),
        if(o_totalprice <= 0, 'bad_price', NULL),
        if(o_orderpriority NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'),
           'bad_priority', NULL)) AS reasons
    FROM raw_orders
)
WHERE reasons <> ''
