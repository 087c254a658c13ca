-- uses: version_series
WITH outdated AS (
    SELECT r.*, own.dbv_idf AS used_dbv_idf, arg_max(later.dbv_idf, later.place) AS current_dbv_idf
    FROM result_history r
    JOIN testcases ON tst_idf = res_id_testcase
    JOIN version_series own ON own.dbv_idf = tst_id_dbml_version
    JOIN version_series later ON later.series = own.series AND later.place > own.place
     AND later.dbv_date_creation <= res_date_execution
    GROUP BY ALL
)
SELECT used_dbv_idf, current_dbv_idf, count(*) AS result_count,
       count(*) FILTER (res_resultat = 'KO') AS ko_count,
       count(DISTINCT res_id_testcase) AS testcase_count,
       min(res_date_execution) AS first_run_at, max(res_date_execution) AS last_run_at
FROM outdated
GROUP BY ALL
