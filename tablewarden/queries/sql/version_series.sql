SELECT dbv_idf, dbv_date_creation,
       [coalesce(dbv_projet_name, ''), coalesce(dbv_schema_cible, '')] AS series,
       row_number() OVER (PARTITION BY series ORDER BY dbv_date_creation, dbv_idf) AS place,
       EXISTS (FROM testcases WHERE tst_id_dbml_version = dbv_idf) AS is_used
FROM schema_versions
