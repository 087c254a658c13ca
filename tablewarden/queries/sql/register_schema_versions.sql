WITH matched AS (
    SELECT m.project_name, v.dbv_idf, v.dbv_date_creation
    FROM manifests m
    LEFT JOIN schema_versions v
      ON v.dbv_projet_name = m.project_name AND v.dbv_projet_version = m.project_version
     AND coalesce(v.dbv_schema_cible, '') = coalesce(m.target_schema, '')
    QUALIFY row_number() OVER (
        PARTITION BY m.project_name ORDER BY v.dbv_date_creation DESC, v.dbv_idf DESC) = 1
)
SELECT project_name,
       coalesce(dbv_idf, (SELECT coalesce(max(dbv_idf), 0) FROM schema_versions)
           + row_number() OVER (PARTITION BY dbv_idf IS NULL ORDER BY project_name)) AS dbv_idf,
       coalesce(dbv_date_creation, TIMESTAMP '2025-07-01 06:00:00') AS dbv_date_creation,
       matched.dbv_idf IS NULL AS is_new
FROM matched
