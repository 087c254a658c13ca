-- uses: declared_columns_in_scope, declared_references
WITH named AS (
    SELECT c.*, r.declared_in, r.ref_pos,
           r.child = c.dataset AND list_contains(r.child_cols, c.column_name) AS is_child,
           if(is_child, r.parent, r.child) AS ref_dataset,
           if(is_child, r.parent_cols, r.child_cols) AS listed,
           if(len(listed) = 0, ['UNKNOWN'], listed) AS ref_columns
    FROM declared_columns_in_scope c JOIN declared_references r USING (project_name)
    WHERE is_child OR (r.parent = c.dataset AND list_contains(r.parent_cols, c.column_name))
)
SELECT *, generate_subscripts(ref_columns, 1) AS ref_column_pos, unnest(ref_columns) AS ref_column
FROM named
