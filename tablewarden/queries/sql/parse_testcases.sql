WITH located AS (
    SELECT *, strpos(tst_table_cible, '.') AS dot,
           nullif(strpos(tst_description, 'RULE_SQL:'), 0) AS marker,
           regexp_extract(
               tst_description,
               '(?:^|[^\pL\pN\pM_])(?i:sur)[\s\pZ]+(\w+\.\w+)\.(\w+)[\s\pZ]+'
                   || '(?i:de[\s\pZ]+r[ée]f[ée]rence)(?:$|[^\pL\pN\pM_])',
               ['dataset', 'name']) AS target
    FROM testcases
)
SELECT tst_idf,
       nullif(upper(if(dot = 0, trim(tst_table_cible, :white_space),
           trim(left(tst_table_cible, dot - 1), :white_space) || '.'
               || trim(substr(tst_table_cible, dot + 1), :white_space))), '') AS dataset,
       nullif(array_to_string([upper(trim(item, :white_space))
           FOR item IN string_split(tst_champ_cible, ',')
           IF trim(item, :white_space) <> ''], ','), '') AS key_columns,
       nullif(upper(target.dataset), '') AS ref_dataset,
       nullif(upper(target.name), '') AS ref_column,
       nullif(trim(substr(tst_description, marker + 9), :white_space), '') AS rule_sql
FROM located
