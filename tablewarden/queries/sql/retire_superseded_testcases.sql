-- uses: version_series
WITH marked AS (
    SELECT *, tst_type IS NOT DISTINCT FROM 'AUTO_GENERER'
        AND coalesce(tst_valide_jusqua > DATE '2025-07-01', true)
        AND EXISTS (
            FROM version_series own JOIN version_series later USING (series)
            WHERE own.dbv_idf = tst_id_dbml_version AND later.place > own.place AND later.is_used
        ) AS is_retired
    FROM testcases
)
SELECT tst_idf, if(is_retired, DATE '2025-07-01', tst_valide_jusqua) AS tst_valide_jusqua,
       if(is_retired, TIMESTAMP '2025-07-01 06:00:00', tst_date_mise_a_jour) AS tst_date_mise_a_jour,
       is_retired
FROM marked
