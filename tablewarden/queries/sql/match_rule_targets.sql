-- uses: declared_columns_in_scope, project_defaults
WITH rules AS (
    SELECT project_name, generate_subscripts(validations, 1) AS rule_pos, unnest(validations) AS rule
    FROM manifests
), targets AS (
    SELECT *, generate_subscripts(rule.targets, 1) AS target_pos, unnest(rule.targets) AS target
    FROM rules
), declared AS (
    SELECT c.project_name, c.table_no, upper(coalesce(t.schema_name, '')) AS schema_name,
           upper(t.table_name) AS table_name, upper(c.column_name) AS name
    FROM declared_columns_in_scope c JOIN declared_tables t USING (table_no)
), found AS (
    SELECT t.project_name, rule_pos, target_pos, count(d.table_no) > 0 AS has_table,
           min(d.table_no) FILTER (d.name = upper(coalesce(target.column_name, ''))) AS table_no
    FROM targets t
    LEFT JOIN declared d
      ON d.project_name = t.project_name
     AND d.schema_name = upper(coalesce(target.schema_name, ''))
     AND d.table_name = upper(coalesce(target.table_name, ''))
    GROUP BY ALL
)
SELECT project_name, rule_pos::INT AS rule_pos, target_pos::INT AS target_pos,
       upper(concat(target.schema_name, '.', target.table_name)) AS dataset,
       upper(coalesce(target.column_name, '')) AS column_name,
       CASE WHEN NOT has_table THEN 'no_table' WHEN table_no IS NULL THEN 'no_column'
            ELSE 'matched' END AS status,
       table_no,
       concat('MET_VAL_', upper(rule.validation_id)) AS met_idf,
       if(target.has_min, target.threshold_min, p.low) AS low,
       if(target.has_max, target.threshold_max, p.high) AS high
FROM targets
JOIN found USING (project_name, rule_pos, target_pos)
JOIN project_defaults p USING (project_name)
