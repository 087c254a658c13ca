WITH findings(finding, testcase_id) AS (
    SELECT 'unknown_metric', tst_idf FROM testcases ANTI JOIN metric_catalog ON met_idf = tst_idf_metrique
    UNION ALL
    SELECT 'unknown_version', tst_idf
    FROM testcases ANTI JOIN schema_versions ON dbv_idf = tst_id_dbml_version
    WHERE tst_id_dbml_version IS NOT NULL
    UNION ALL
    SELECT 'bad_bounds', tst_idf FROM testcases
    WHERE (tst_seuil_borne_inferieure <= tst_seuil_borne_superieure) IS NOT TRUE
    UNION ALL
    SELECT 'unknown_testcase', res_id_testcase
    FROM result_history ANTI JOIN testcases ON tst_idf = res_id_testcase
    UNION ALL
    SELECT 'missing_value', res_id_testcase FROM result_history
    WHERE res_resultat IN ('OK', 'KO') AND res_valeur_mesuree IS NULL
    UNION ALL
    SELECT 'ran_after_expiry', tst_idf FROM result_history JOIN testcases ON tst_idf = res_id_testcase
    WHERE res_date_execution::DATE >= tst_valide_jusqua
)
SELECT finding, testcase_id, count(*) AS row_count FROM findings GROUP BY ALL
