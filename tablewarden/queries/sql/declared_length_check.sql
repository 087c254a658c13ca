-- uses: raw_cells
WITH declared AS (
    SELECT lower(table_name) AS table_name, lower(col.column_name) AS column_name,
           min(try_cast(regexp_extract(
               lower(replace(col.data_type, ' ', '')), '^varchar\((\d+)\)$', 1) AS INT)) AS declared_length
    FROM (SELECT table_name, unnest(cols) AS col FROM declared_tables WHERE project_name = 'retail')
    GROUP BY 1, 2
)
SELECT table_name, column_name, declared_length, max(length(text))::INT AS max_length,
       count(*) FILTER (length(text) > declared_length) AS invalid_count,
       if(invalid_count = 0, 'OK', 'KO') AS outcome
FROM declared JOIN raw_cells USING (table_name, column_name)
WHERE column_type = 'VARCHAR' AND declared_length IS NOT NULL
GROUP BY table_name, column_name, declared_length
