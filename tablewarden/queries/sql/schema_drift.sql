-- uses: declared_columns_in_scope
WITH declared AS (
    SELECT dataset, upper(column_name) AS column_name, true AS is_declared,
           min(upper(replace(cols[ordinal].data_type, ' ', ''))) AS declared_type
    FROM declared_columns_in_scope JOIN declared_tables USING (table_no) GROUP BY 1, 2
), physical AS (
    SELECT upper(table_schema || '.' || table_name) AS dataset, upper(column_name) AS column_name,
           true AS is_physical, min(upper(replace(data_type, ' ', ''))) AS physical_type
    FROM warehouse_columns WHERE table_catalog = 'LIVE' GROUP BY 1, 2
), compared AS (
    SELECT dataset, column_name, CASE
        WHEN dataset NOT IN (SELECT dataset FROM physical) THEN 'table_missing'
        WHEN dataset NOT IN (SELECT dataset FROM declared) THEN 'table_undeclared'
        WHEN is_physical IS NULL THEN 'column_missing'
        WHEN is_declared IS NULL THEN 'column_undeclared'
        WHEN declared_type <> physical_type THEN 'type_changed' END AS drift,
        declared_type, physical_type
    FROM declared FULL JOIN physical USING (dataset, column_name)
)
SELECT * FROM compared WHERE drift IS NOT NULL
