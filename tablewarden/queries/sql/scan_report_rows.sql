-- uses: report_entries
SELECT report_id, check_pos, res_id_testcase, res_date_execution, res_valeur_mesuree, res_resultat
FROM report_entries
WHERE res_id_testcase IS NOT NULL
