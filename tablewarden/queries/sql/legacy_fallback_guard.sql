-- uses: project_testcases
SELECT project_name,
       count(*) FILTER (is_versioned AND kind IS NOT NULL) AS versioned_count,
       count(*) FILTER (is_legacy) AS legacy_count,
       CASE WHEN versioned_count > 0 THEN 'versioned' WHEN legacy_count > 0 THEN 'refused'
            ELSE 'empty' END AS status
FROM manifests LEFT JOIN project_testcases USING (project_name)
GROUP BY project_name
