-- uses: raw_cells
SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count,
       row_count - count(text) AS missing_count,
       100::DOUBLE * missing_count / nullif(row_count, 0) AS missing_percent,
       CASE WHEN row_count = 0 THEN 'NOT_EVALUATED' WHEN missing_count = 0 THEN 'OK'
            ELSE 'KO' END AS outcome
FROM raw_cells
GROUP BY table_name, column_name
