-- uses: active_testcases, parse_testcases
WITH named AS (
    SELECT *, trim(coalesce(tst_champ_cible, ''), :white_space) AS name,
           [trim(piece, :white_space) FOR piece IN string_split(dataset, '.')] AS pieces
    FROM active_testcases JOIN parse_testcases USING (tst_idf) JOIN testcases USING (tst_idf)
), judged AS (
    SELECT project_name, tst_idf, CASE
        WHEN low IS NULL OR high IS NULL THEN 'null_bound'
        WHEN kind = 'autre' THEN 'other_kind'
        WHEN kind = 'integrite' AND ref_dataset IS NULL THEN 'no_reference'
        WHEN name = '' OR (kind = 'unicite' AND key_columns IS NULL) THEN 'no_column'
        WHEN kind = 'validation_metier' AND rule_sql IS NULL THEN 'no_rule'
        WHEN kind IN ('integrite', 'tracabilite', 'validation_metier') AND (
            len(pieces) > if(kind = 'tracabilite', 2, 3)
            OR NOT list_bool_and([regexp_full_match(piece, '\w+') FOR piece IN pieces || [name]]))
            THEN 'bad_identifier'
        ELSE 'ok' END AS verdict
    FROM named
)
SELECT *, bool_or(verdict IN ('null_bound', 'bad_identifier')) OVER (PARTITION BY project_name)
    AS project_blocked
FROM judged
