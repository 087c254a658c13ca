SELECT *
FROM result_history
WINDOW timeline AS (PARTITION BY res_id_testcase ORDER BY res_date_execution)
QUALIFY res_date_execution >= TIMESTAMP '2025-06-01'
     OR lead(res_date_execution) OVER timeline IS NULL
     OR res_resultat IS DISTINCT FROM lag(res_resultat) OVER timeline
     OR res_valeur_mesuree IS DISTINCT FROM lag(res_valeur_mesuree) OVER timeline
