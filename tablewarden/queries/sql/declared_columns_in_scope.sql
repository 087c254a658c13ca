WITH scopes AS (
    SELECT project_name,
           regexp_replace(upper(trim(target_schema, :white_space)), '^SCH_REF_', '') AS scope
    FROM manifests
), listed AS (
    SELECT table_no, project_name,
           upper(concat_ws('.', nullif(schema_name, ''), table_name)) AS dataset,
           generate_subscripts(cols, 1) AS ordinal, unnest(cols) AS col
    FROM declared_tables
)
SELECT table_no, ordinal::INT AS ordinal, project_name, dataset, col.column_name,
       coalesce(col.is_pk, false) AS is_key,
       is_key OR coalesce(col.not_null, false) AS is_required
FROM listed JOIN scopes USING (project_name)
WHERE scope <> '' AND starts_with(dataset, scope || '.') AND col.column_name IS NOT NULL
