-- uses: match_rule_targets
WITH needed AS (
    SELECT met_idf, validations[rule_pos] AS rule
    FROM match_rule_targets JOIN manifests USING (project_name)
    WHERE status = 'matched' AND met_idf NOT IN (SELECT met_idf FROM metric_catalog)
    QUALIFY row_number() OVER (PARTITION BY met_idf ORDER BY project_name, rule_pos) = 1
)
SELECT *, false AS is_new FROM metric_catalog
UNION ALL
SELECT met_idf, concat('Validation Métier - ', rule.validation_name), 'VAL_METIER',
       coalesce(rule.description, ''), nullif(rule.formula, ''), TIMESTAMP '2025-07-01 06:00:00', true
FROM needed
