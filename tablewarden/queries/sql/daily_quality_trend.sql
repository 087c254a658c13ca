-- uses: testcase_places
WITH finals AS (
    SELECT res_id_testcase AS tst_idf, res_date_execution::DATE AS run_date,
           arg_max(res_resultat, res_date_execution) AS outcome
    FROM result_history GROUP BY ALL
), days AS (
    SELECT schema_name, run_date, count(*) FILTER (outcome = 'OK') AS ok_count,
           count(*) FILTER (outcome = 'KO') AS ko_count,
           count(*) FILTER (outcome NOT IN ('OK', 'KO')) AS other_count
    FROM finals JOIN testcase_places USING (tst_idf) GROUP BY ALL
)
SELECT *, ok_count / nullif(ok_count + ko_count, 0) AS pass_rate,
       sum(ok_count) OVER week / nullif(sum(ok_count + ko_count) OVER week, 0) AS pass_rate_7d
FROM days
WINDOW week AS (PARTITION BY schema_name ORDER BY run_date RANGE INTERVAL 6 DAY PRECEDING)
