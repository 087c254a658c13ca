-- uses: build_check_plan
WITH owned AS (
    SELECT project_name, tst_idf, bool_or(is_planned) AS is_planned
    FROM (
        SELECT project_name, tst_idf, true AS is_planned FROM build_check_plan
        UNION ALL
        SELECT dbv_projet_name, tst_idf, false
        FROM testcases JOIN schema_versions ON dbv_idf = tst_id_dbml_version)
    GROUP BY ALL
), results AS (
    SELECT res_id_testcase AS tst_idf, res_date_execution AS run_at, res_resultat AS outcome,
           lag(res_resultat) OVER (PARTITION BY res_id_testcase ORDER BY res_date_execution)
               AS previous
    FROM result_history
), scans AS (
    SELECT project_name, max(run_at) AS any_scan,
           max(run_at) FILTER (previous = 'OK' OR NOT is_planned) AS full_scan
    FROM owned JOIN results USING (tst_idf) GROUP BY ALL
), latest AS (
    SELECT tst_idf, max(run_at) AS last_run_at, arg_max(outcome, run_at) AS outcome
    FROM results GROUP BY ALL
)
SELECT project_name, tst_idf, dataset, kind,
       if(outcome = 'OK', full_scan, any_scan) AS last_scan_at, last_run_at
FROM build_check_plan JOIN scans USING (project_name) LEFT JOIN latest USING (tst_idf)
WHERE coalesce(last_run_at, '-infinity') < last_scan_at
