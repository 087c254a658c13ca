-- uses: raw_cells
WITH counted AS (
    SELECT table_name, column_name, text, count(text) AS copies,
           if(column_type = 'VARCHAR', NULL, try_cast(text AS DECIMAL(38, 2))) AS number
    FROM raw_cells WHERE column_name <> 'loaded_at'
    GROUP BY table_name, column_name, column_type, text
)
SELECT table_name, column_name, sum(copies)::BIGINT AS value_count, count(text) AS distinct_count,
       any_value(text ORDER BY number, text) AS min_value,
       any_value(text ORDER BY number DESC, text DESC) AS max_value,
       any_value(text ORDER BY copies DESC, number, text) AS top_value,
       max(copies) AS top_count
FROM counted
GROUP BY ALL
