-- uses: consolidate_results, report_documents
SELECT res_id_testcase, executed_at AS res_date_execution, res_valeur_mesuree, res_resultat, report_id
FROM consolidate_results JOIN report_documents USING (report_id)
QUALIFY row_number() OVER (
    PARTITION BY res_id_testcase, executed_at ORDER BY received_at DESC, report_id DESC) = 1
