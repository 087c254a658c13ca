-- uses: line_faults
SELECT * FROM (
    SELECT l_orderkey, l_linenumber, loaded_at, concat_ws(',',
        if(missing_key, 'missing_key', NULL),
        if(NOT missing_key AND count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1,
           'duplicate_key', NULL),
        if(l_orderkey IS NOT NULL AND NOT EXISTS (FROM raw_orders WHERE o_orderkey = l_orderkey),
           'orphan_order', NULL),
        if(bad_quantity, 'bad_quantity', NULL), if(bad_discount, 'bad_discount', NULL),
        if(bad_tax, 'bad_tax', NULL), if(bad_dates, 'bad_dates', NULL)) AS reasons
    FROM line_faults
)
WHERE reasons <> ''
