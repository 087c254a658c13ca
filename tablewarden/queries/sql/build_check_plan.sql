-- uses: active_testcases, parse_testcases, screen_testcases
SELECT project_name, tst_idf, dataset, kind,
       if(kind = 'unicite', key_columns, upper(trim(tst_champ_cible, :white_space))) AS check_columns,
       if(kind = 'integrite', ref_dataset, NULL) AS ref_dataset,
       if(kind = 'integrite', ref_column, NULL) AS ref_column,
       if(kind = 'validation_metier', rule_sql, NULL) AS rule_sql,
       low, high
FROM active_testcases
JOIN screen_testcases USING (project_name, tst_idf)
JOIN parse_testcases USING (tst_idf)
JOIN testcases USING (tst_idf)
WHERE verdict = 'ok' AND NOT project_blocked
