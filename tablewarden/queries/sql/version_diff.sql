-- uses: version_series, testcase_places
WITH steps AS (
    SELECT dbv_idf AS new_dbv_idf, lag(dbv_idf) OVER (PARTITION BY series ORDER BY place) AS old_dbv_idf
    FROM version_series WHERE is_used QUALIFY old_dbv_idf IS NOT NULL
), checks AS (
    SELECT tst_id_dbml_version AS dbv_idf, dataset,
           upper(translate(coalesce(tst_champ_cible, ''), :white_space, '')) AS check_columns,
           upper(translate(coalesce(tst_idf_metrique, ''), :white_space, '')) AS metric,
           list_sort(list(DISTINCT [tst_seuil_borne_inferieure, tst_seuil_borne_superieure])) AS bounds
    FROM testcase_places GROUP BY ALL
)
SELECT new_dbv_idf, dataset, check_columns, metric, old_dbv_idf,
       CASE WHEN earlier.bounds IS NULL THEN 'added' WHEN later.bounds IS NULL THEN 'removed'
            ELSE 'bounds_changed' END AS change_type
FROM (FROM steps JOIN checks ON dbv_idf = old_dbv_idf) earlier
FULL JOIN (FROM steps JOIN checks ON dbv_idf = new_dbv_idf) later
USING (new_dbv_idf, dataset, check_columns, metric, old_dbv_idf)
WHERE earlier.bounds IS DISTINCT FROM later.bounds
