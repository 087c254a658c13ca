-- uses: declared_checks
SELECT tst_idf, project_name, table_no, kind, dataset AS tst_table_cible, shown AS tst_champ_cible,
       metric AS tst_idf_metrique, dbv_idf, low, high,
       tst_idf NOT IN (SELECT tst_idf FROM testcases) AS is_new
FROM declared_checks
