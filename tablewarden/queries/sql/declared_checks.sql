-- uses: declared_columns_in_scope, referring_columns, match_rule_targets, classify_metrics, project_defaults, register_schema_versions
WITH checks AS (
    SELECT table_no, 'tracabilite' AS kind, column_name AS shown, [ordinal] AS place
    FROM declared_columns_in_scope
    UNION ALL BY NAME
    SELECT table_no, 'completude' AS kind, column_name AS shown, [ordinal] AS place
    FROM declared_columns_in_scope WHERE is_required
    UNION ALL BY NAME
    SELECT table_no, 'unicite' AS kind, string_agg(column_name, ',' ORDER BY ordinal) AS shown,
           string_agg(column_name, ',' ORDER BY column_name) AS sorted
    FROM declared_columns_in_scope WHERE is_key GROUP BY table_no
    UNION ALL BY NAME
    SELECT table_no, 'integrite' AS kind, column_name AS shown,
           [ordinal, declared_in, ref_pos, ref_column_pos] AS place,
           ref_dataset || '.' || ref_column AS suffix
    FROM referring_columns
    UNION ALL BY NAME
    SELECT table_no, 'validation_metier' AS kind, column_name AS shown,
           [rule_pos, target_pos] AS place, validations[rule_pos].validation_id AS suffix,
           validations[rule_pos].validation_name AS rule_name,
           validations[rule_pos].targets[target_pos].rule_sql AS rule_sql,
           met_idf AS rule_metric, low AS rule_low, high AS rule_high
    FROM match_rule_targets JOIN manifests USING (project_name) WHERE status = 'matched'
), identified AS (
    SELECT c.*, t.project_name, t.schema_name, t.table_name, v.dbv_idf,
           p.source_id, p.weight, p.freq, p.valid_from, p.valid_until,
           upper(concat_ws('.', nullif(t.schema_name, ''), t.table_name)) AS dataset,
           coalesce(c.rule_metric, m.met_idf) AS metric,
           if(c.kind = 'validation_metier', c.rule_low, p.low) AS low,
           if(c.kind = 'validation_metier', c.rule_high, p.high) AS high,
           'TC_' || left(sha256(concat_ws('|', upper(c.kind), dataset,
               replace(upper(trim(coalesce(sorted, shown), :white_space)), ' ', ''),
               metric, p.source_id, v.dbv_idf,
               upper(trim(nullif(suffix, ''), :white_space)))), 32) AS tst_idf
    FROM checks c
    JOIN declared_tables t USING (table_no)
    JOIN project_defaults p USING (project_name)
    JOIN register_schema_versions v USING (project_name)
    LEFT JOIN classify_metrics m ON m.kind = c.kind AND m.is_default
)
SELECT * FROM identified
WHERE metric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tst_idf ORDER BY table_no, place) = 1
