-- uses: line_faults
SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (is_defective) AS defect_count,
       100::DOUBLE * defect_count / row_count AS defect_percent,
       if(20 * defect_count <= row_count, 'OK', 'KO') AS outcome,
       if(outcome = 'OK', row_count, 0) AS published_rows
FROM line_faults
GROUP BY load_date
