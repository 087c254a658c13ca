-- uses: declared_checks, parse_testcases
SELECT project_name, tst_idf, kind,
       concat_ws(',',
           if(low IS DISTINCT FROM tst_seuil_borne_inferieure, 'low', NULL),
           if(high IS DISTINCT FROM tst_seuil_borne_superieure, 'high', NULL),
           if(weight IS DISTINCT FROM tst_poids, 'weight', NULL),
           if(freq IS DISTINCT FROM tst_freq, 'freq', NULL),
           if(valid_from IS DISTINCT FROM tst_valide_de, 'valid_from', NULL),
           if(valid_until IS DISTINCT FROM tst_valide_jusqua, 'valid_until', NULL),
           if(kind = 'validation_metier'
              AND nullif(trim(d.rule_sql, :white_space), '') IS DISTINCT FROM p.rule_sql,
              'rule_sql', NULL)) AS differences
FROM declared_checks d
JOIN testcases USING (tst_idf)
JOIN parse_testcases p USING (tst_idf)
WHERE differences <> ''
