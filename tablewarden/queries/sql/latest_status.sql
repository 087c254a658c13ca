WITH runs AS (
    SELECT res_id_testcase AS tst_idf,
           list(result_history ORDER BY res_date_execution DESC) AS results,
           max(res_date_execution) FILTER (res_resultat = 'OK') AS last_ok_at
    FROM result_history GROUP BY 1
)
SELECT tst_idf, coalesce(len(results), 0) AS run_count,
       results[1].res_date_execution AS last_run_at, results[1].res_valeur_mesuree AS last_value,
       results[1].res_resultat AS last_outcome, results[2].res_resultat AS previous_outcome,
       last_ok_at, (DATE '2025-07-01' - last_run_at::DATE)::INT AS days_idle,
       coalesce(last_outcome = 'KO' AND previous_outcome = 'OK', false) AS is_regression
FROM testcases LEFT JOIN runs USING (tst_idf)
