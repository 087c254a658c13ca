SELECT res_id_testcase, res_date_execution, res_valeur_mesuree, res_resultat AS old_outcome,
       CASE WHEN res_valeur_mesuree IS NULL THEN 'NOT_EVALUATED'
            WHEN res_valeur_mesuree BETWEEN tst_seuil_borne_inferieure AND tst_seuil_borne_superieure
            THEN 'OK' ELSE 'KO' END AS new_outcome
FROM result_history JOIN testcases ON tst_idf = res_id_testcase
WHERE res_resultat IN ('OK', 'KO') AND new_outcome <> res_resultat
  AND tst_seuil_borne_inferieure IS NOT NULL AND tst_seuil_borne_superieure IS NOT NULL
