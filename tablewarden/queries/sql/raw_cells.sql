WITH cells AS (
    SELECT 'raw_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customer)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_lineitem', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_lineitem)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_partsupp', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_partsupp)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), listed AS (
    SELECT 'raw_customer' AS table_name, column_name, column_type FROM (DESCRIBE raw_customer)
    UNION ALL SELECT 'raw_orders', column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_lineitem', column_name, column_type FROM (DESCRIBE raw_lineitem)
    UNION ALL SELECT 'raw_partsupp', column_name, column_type FROM (DESCRIBE raw_partsupp)
)
SELECT listed.*, cells.table_name IS NOT NULL AS is_cell, text
FROM listed LEFT JOIN cells USING (table_name, column_name)
