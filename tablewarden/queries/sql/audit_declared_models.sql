-- uses: declared_references
WITH tables AS (
    SELECT table_no, project_name, dataset,
           [col.column_name FOR col IN named] AS names,
           [upper(replace(col.data_type, ' ', '')) FOR col IN named] AS types,
           [col.column_name FOR col IN named IF col.is_pk] AS keys
    FROM (
        SELECT *, upper(concat_ws('.', nullif(schema_name, ''), table_name)) AS dataset,
               coalesce([col FOR col IN cols IF col.column_name IS NOT NULL], []) AS named
        FROM declared_tables)
), parents AS (
    FROM tables QUALIFY table_no = min(table_no) OVER (PARTITION BY project_name, dataset)
), items AS (
    SELECT table_no, 'no_key' AS finding, project_name FROM tables WHERE len(keys) = 0
    UNION ALL
    SELECT table_no, 'bad_name', project_name
    FROM (SELECT *, unnest(names) AS name FROM tables)
    WHERE NOT regexp_full_match(trim(name, :white_space), '[A-Za-z0-9_]+')
    UNION ALL
    SELECT c.table_no,
           CASE WHEN p.table_no IS NULL THEN 'unknown_parent'
                WHEN len(child_cols) = 0 OR len(child_cols) <> len(parent_cols) THEN 'bad_arity'
                WHEN NOT (list_has_all(c.names, child_cols) AND list_has_all(p.names, parent_cols))
                    THEN 'unknown_column'
                WHEN NOT (list_has_all(p.keys, parent_cols) AND list_has_all(parent_cols, p.keys))
                    THEN 'parent_not_key'
                WHEN list_bool_or([c.types[list_position(c.names, child_cols[n])]
                                   <> p.types[list_position(p.names, parent_cols[n])]
                                   FOR n IN generate_series(1, len(child_cols))])
                    THEN 'type_mismatch' END,
           c.project_name
    FROM declared_references r JOIN tables c ON c.table_no = declared_in
    LEFT JOIN parents p ON p.project_name = r.project_name AND p.dataset = r.parent
)
SELECT *, count(*) AS item_count FROM items WHERE finding IS NOT NULL GROUP BY ALL
