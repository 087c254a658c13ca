-- uses: scan_report_rows
SELECT report_id, res_id_testcase, check_pos, res_valeur_mesuree, res_resultat,
       count(*) OVER testcase AS entry_count,
       res_resultat = 'OK' AND bool_or(res_resultat = 'KO') OVER testcase AS hides_failure
FROM scan_report_rows
WINDOW testcase AS (PARTITION BY report_id, res_id_testcase)
QUALIFY row_number() OVER (
    testcase ORDER BY list_position(['OK', 'KO', 'NOT_EVALUATED', 'ERROR'], res_resultat), check_pos) = 1
