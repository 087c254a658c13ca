-- uses: report_documents
WITH entries AS (
    SELECT report_id, received_at, executed_at,
           generate_subscripts(checks, 1)::INT AS check_pos, unnest(checks) AS entry
    FROM (SELECT *, json_extract(document, '$.checks[*]') AS checks FROM report_documents)
)
SELECT report_id, received_at, check_pos,
       coalesce(nullif(entry ->> 'name', ''), entry ->> 'identity', '') AS label,
       coalesce(
           [item ->> 'value' FOR item IN json_extract(entry, '$.resourceAttributes[*]')
            IF (item ->> 'name') = 'TST_IDF' AND (item ->> 'value') <> ''
               AND json_type(item, '$.value') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')][1],
           CASE WHEN json_type(entry, '$.attributes.TST_IDF') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                THEN nullif(entry ->> '$.attributes.TST_IDF', '') END,
           nullif(regexp_extract(entry ->> 'definition', 'TST_IDF:\s*"([^"]+)"', 1), '')
       ) AS res_id_testcase,
       executed_at AS res_date_execution,
       CASE WHEN upper(entry ->> 'outcome') IN ('PASS', 'OK') THEN 'OK'
            WHEN upper(entry ->> 'outcome') IN ('FAIL', 'WARN', 'KO') THEN 'KO'
            WHEN upper(entry ->> 'outcome') IN ('SKIPPED', 'NOT_EVALUATED') THEN 'NOT_EVALUATED'
            ELSE 'ERROR' END AS res_resultat,
       CASE WHEN res_resultat IN ('OK', 'KO') THEN
           [item::DOUBLE FOR item IN [json_extract(entry, '$.diagnostics.value')]
                || json_extract(entry, '$.diagnostics.metrics.*')
            IF json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')][1]
       END AS res_valeur_mesuree
FROM entries
