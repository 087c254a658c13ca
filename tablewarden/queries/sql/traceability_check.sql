-- uses: classify_metrics
WITH checks AS (
    SELECT tst_idf, tst_seuil_borne_inferieure AS low, tst_seuil_borne_superieure AS high,
           strpos(tst_table_cible, '.') AS dot,
           upper(trim(left(tst_table_cible, dot - 1), :white_space)) AS table_schema,
           upper(trim(substr(tst_table_cible, dot + 1), :white_space)) AS table_name,
           upper(trim(tst_champ_cible, :white_space)) AS column_name
    FROM testcases JOIN classify_metrics ON met_idf = tst_idf_metrique
    WHERE kind = 'tracabilite' AND low IS NOT NULL AND high IS NOT NULL AND dot > 0 AND column_name <> ''
)
SELECT tst_idf, count(table_catalog) AS matched_rows,
       if(matched_rows = 0, high + 1, avg((coalesce(column_comment, '') = '')::INT)) AS measured_value,
       if(measured_value BETWEEN low AND high, 'OK', 'KO') AS outcome
FROM checks LEFT JOIN warehouse_columns USING (table_schema, table_name, column_name)
GROUP BY tst_idf, low, high
