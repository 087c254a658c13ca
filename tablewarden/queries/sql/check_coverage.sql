-- uses: active_testcases, parse_testcases
WITH watched AS (
    SELECT dataset, unnest(string_split(key_columns, ',')) AS name
    FROM active_testcases JOIN parse_testcases USING (tst_idf)
    WHERE kind NOT IN ('tracabilite', 'autre')
), live AS (
    SELECT upper(table_schema || '.' || table_name) AS dataset, upper(column_name) AS name, column_comment
    FROM warehouse_columns WHERE table_catalog = 'LIVE'
)
SELECT dataset, count(DISTINCT live.name) AS column_count,
       count(DISTINCT live.name) FILTER (column_comment <> '') AS documented_count,
       count(DISTINCT watched.name) AS checked_count, checked_count / column_count AS coverage
FROM live LEFT JOIN watched USING (dataset, name)
GROUP BY dataset
