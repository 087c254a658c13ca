-- uses: declared_references
SELECT upper(concat_ws('.', nullif(schema_name, ''), table_name)) AS dataset FROM declared_tables
UNION
SELECT parent FROM declared_references
