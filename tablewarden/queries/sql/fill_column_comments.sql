-- uses: declared_columns_in_scope
WITH donors AS (
    SELECT dataset, upper(column_name) AS name,
           first(cols[ordinal].note ORDER BY table_no, ordinal) AS new_comment
    FROM declared_columns_in_scope JOIN declared_tables USING (table_no)
    WHERE cols[ordinal].note <> ''
    GROUP BY ALL
)
SELECT table_catalog, table_schema, table_name, column_name, new_comment, count(*) AS filled_rows
FROM warehouse_columns
JOIN donors ON dataset = upper(table_schema || '.' || table_name) AND name = upper(column_name)
WHERE coalesce(column_comment, '') = ''
GROUP BY ALL
