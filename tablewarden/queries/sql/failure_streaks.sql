WITH numbered AS (
    SELECT *, sum((res_resultat = 'OK')::INT) OVER timeline AS passes_so_far,
           lead(res_date_execution) OVER timeline AS next_run_at
    FROM result_history
    WHERE res_resultat IN ('OK', 'KO')
    WINDOW timeline AS (PARTITION BY res_id_testcase ORDER BY res_date_execution)
)
SELECT res_id_testcase, list(res_date_execution ORDER BY res_date_execution) AS times,
       list(res_valeur_mesuree ORDER BY res_date_execution) AS measures,
       last(next_run_at ORDER BY res_date_execution) AS resolved_at
FROM numbered
WHERE res_resultat = 'KO'
GROUP BY res_id_testcase, passes_so_far
