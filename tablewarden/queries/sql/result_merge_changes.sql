-- uses: stream_publish_results
SELECT res_id_testcase, res_date_execution,
       if(h.res_resultat IS NULL, 'insert', 'update') AS change_type,
       h.res_valeur_mesuree AS old_value, h.res_resultat AS old_outcome,
       r.res_valeur_mesuree AS new_value, r.res_resultat AS new_outcome, report_id
FROM stream_publish_results r LEFT JOIN result_history h USING (res_id_testcase, res_date_execution)
WHERE old_value IS DISTINCT FROM new_value OR old_outcome IS DISTINCT FROM new_outcome
