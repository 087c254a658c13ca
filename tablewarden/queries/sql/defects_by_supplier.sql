-- uses: line_faults
SELECT l_suppkey, count(*) AS line_count, count(*) FILTER (is_defective) AS defect_count,
       100::DOUBLE * defect_count / line_count AS defect_percent,
       rank() OVER (ORDER BY defect_count DESC) AS defect_rank,
       sum(defect_count) OVER (ORDER BY defect_count DESC)
           / nullif(sum(defect_count) OVER (), 0) AS cumulative_share
FROM line_faults
GROUP BY l_suppkey
