-- uses: declared_checks
SELECT tst_idf,
       left(array_to_string([upper(trim(coalesce(piece, ''), :white_space)) FOR piece IN [
           if(m.met_idf IS NULL, 'VAL_METIER', m.met_type), schema_name, table_name,
           replace(shown, ',', '_'), tst_idf[4:11], '0']], '-'), 255) AS tst_nom_test,
       source_id AS tst_source_cible_id, dataset AS tst_table_cible, shown AS tst_champ_cible,
       metric AS tst_idf_metrique, 'AUTO_GENERER' AS tst_type,
       CASE kind
           WHEN 'completude' THEN format('Test de complétude - Table {}, Colonne {}', dataset, shown)
           WHEN 'tracabilite' THEN format('Test de traçabilité - Table {}, Colonne {}', dataset, shown)
           WHEN 'unicite' THEN format('Test d''unicité - Table {}, Colonnes PK ({})', dataset, shown)
           WHEN 'integrite' THEN format(
               'Test d''intégrité - Table {}, Colonne {} sur {} de référence', dataset, shown, suffix)
           ELSE format('Test de validation métier - Table {}, Colonne {} - Règle: {} - RULE_SQL: {}',
                       dataset, shown, coalesce(rule_name, ''), coalesce(rule_sql, ''))
       END AS tst_description,
       weight AS tst_poids, low AS tst_seuil_borne_inferieure, high AS tst_seuil_borne_superieure,
       freq AS tst_freq, NULL::TIMESTAMP AS tst_date_mise_a_jour,
       DATE '2025-07-01' AS tst_date_creation, valid_from AS tst_valide_de,
       valid_until AS tst_valide_jusqua, dbv_idf AS tst_id_dbml_version
FROM declared_checks LEFT JOIN metric_catalog m ON m.met_idf = metric
WHERE tst_idf NOT IN (SELECT tst_idf FROM testcases)
