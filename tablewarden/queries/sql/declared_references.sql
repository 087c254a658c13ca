SELECT project_name, table_no AS declared_in, ref_pos,
       upper(concat_ws('.', nullif(schema_name, ''), table_name)) AS child,
       coalesce([name FOR name IN ref.child_cols IF name IS NOT NULL], []) AS child_cols,
       upper(concat_ws('.', nullif(ref.parent_schema, ''), ref.parent_table)) AS parent,
       coalesce([name FOR name IN ref.parent_cols IF name IS NOT NULL], []) AS parent_cols
FROM (SELECT *, generate_subscripts(refs, 1) AS ref_pos, unnest(refs) AS ref FROM declared_tables)
WHERE ref.parent_table IS NOT NULL
