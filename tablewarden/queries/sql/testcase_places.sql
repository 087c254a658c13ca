SELECT *, upper(translate(coalesce(tst_table_cible, ''), :white_space, '')) AS dataset,
       split_part(dataset, '.', 1) AS schema_name
FROM testcases
