-- uses: project_testcases
WITH taken AS (
    SELECT * FROM project_testcases
    WHERE kind IS NOT NULL
    QUALIFY if(bool_or(is_versioned) OVER (PARTITION BY project_name), is_versioned, is_legacy)
)
SELECT project_name, tst_idf, kind, tst_seuil_borne_inferieure AS low,
       tst_seuil_borne_superieure AS high, is_legacy
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY project_name, tst_nom_test, tst_table_cible, tst_champ_cible, tst_idf_metrique
    ORDER BY tst_date_creation DESC NULLS LAST, tst_idf) = 1
