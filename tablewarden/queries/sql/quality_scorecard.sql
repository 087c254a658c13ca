-- uses: latest_status, testcase_places
SELECT CASE WHEN grouping(dataset) = 0 THEN 'dataset' WHEN grouping(schema_name) = 0 THEN 'schema'
            ELSE 'total' END AS level,
       coalesce(dataset, schema_name, 'ALL') AS scope_name, count(*) AS testcase_count,
       count(*) FILTER (last_outcome = 'OK') AS ok_count,
       count(*) FILTER (last_outcome = 'KO') AS ko_count,
       100 * sum(if(last_outcome = 'OK', coalesce(tst_poids, 1), 0))
           / nullif(sum(coalesce(tst_poids, 1)) FILTER (last_outcome IN ('OK', 'KO')), 0) AS score
FROM latest_status JOIN testcase_places USING (tst_idf)
WHERE run_count > 0
GROUP BY GROUPING SETS ((dataset), (schema_name), ())
