-- uses: register_schema_versions, classify_metrics
SELECT p.project_name, t.*, m.kind,
       NOT v.is_new AND t.tst_id_dbml_version IS NOT DISTINCT FROM v.dbv_idf AS is_versioned,
       t.tst_id_dbml_version IS NULL AS is_legacy
FROM manifests p
JOIN register_schema_versions v USING (project_name)
JOIN testcases t ON starts_with(t.tst_table_cible, upper(p.target_schema) || '.')
LEFT JOIN classify_metrics m ON m.met_idf = t.tst_idf_metrique
WHERE t.tst_type = 'AUTO_GENERER' AND coalesce(t.tst_valide_jusqua > DATE '2025-07-01', true)
