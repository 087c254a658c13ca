-- uses: testcase_places
WITH steps AS (
    SELECT res_id_testcase AS tst_idf, res_resultat <> lag(res_resultat) OVER (
        PARTITION BY res_id_testcase ORDER BY res_date_execution) AS flipped
    FROM result_history WHERE res_resultat IN ('OK', 'KO')
), rates AS (
    SELECT tst_idf, count(*) AS evaluated_count, count(*) FILTER (flipped) AS flip_count,
           flip_count / (evaluated_count - 1) AS flip_rate
    FROM steps GROUP BY tst_idf HAVING evaluated_count >= 10 AND flip_count > 0
)
SELECT schema_name,
       (row_number() OVER (PARTITION BY schema_name ORDER BY flip_rate DESC, tst_idf))::INT AS flaky_rank,
       rates.*
FROM rates JOIN testcase_places USING (tst_idf)
QUALIFY flaky_rank <= 10
