-- uses: generate_testcases, register_schema_versions, register_rule_metrics, publish_results
WITH stages AS (
    SELECT unnest(['before', 'after']) AS stage
), catalogue AS (
    SELECT stage, tst_idf, tst_idf_metrique AS met_idf, tst_id_dbml_version AS dbv_idf
    FROM testcases, stages
    UNION ALL SELECT 'after', tst_idf, tst_idf_metrique, tst_id_dbml_version FROM generate_testcases
), versions AS (
    SELECT stage, dbv_idf, dbv_projet_name FROM schema_versions, stages
    UNION ALL SELECT 'after', dbv_idf, project_name FROM register_schema_versions WHERE is_new
), metrics AS (
    SELECT 'before' AS stage, met_idf, met_type AS criterion FROM metric_catalog
    UNION ALL SELECT 'after', met_idf, met_type FROM register_rule_metrics
), results AS (
    SELECT 'before' AS stage, res_id_testcase AS tst_idf, res_date_execution, res_resultat
    FROM result_history
    UNION ALL SELECT 'after', res_id_testcase, res_date_execution, res_resultat FROM publish_results
)
SELECT stage, coalesce(dbv_projet_name, '') AS project_name, coalesce(criterion, '') AS met_type,
       count(DISTINCT tst_idf) AS testcase_count, count(res_resultat) AS result_count,
       count(*) FILTER (res_resultat = 'KO') AS ko_count, max(res_date_execution) AS last_run_at
FROM catalogue
LEFT JOIN versions USING (stage, dbv_idf)
LEFT JOIN metrics USING (stage, met_idf)
LEFT JOIN results USING (stage, tst_idf)
GROUP BY ALL
