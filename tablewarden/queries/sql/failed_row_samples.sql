-- uses: line_faults
WITH violations AS (
    SELECT 'quantity_positive' AS rule_id, * FROM line_faults WHERE bad_quantity
    UNION ALL SELECT 'discount_range_valid', * FROM line_faults WHERE bad_discount
    UNION ALL SELECT 'tax_range_valid', * FROM line_faults WHERE bad_tax
    UNION ALL SELECT 'shipdate_coherence', * FROM line_faults WHERE bad_dates
)
SELECT rule_id,
       (row_number() OVER (PARTITION BY rule_id
           ORDER BY loaded_at DESC, l_orderkey NULLS LAST, l_linenumber NULLS LAST))::INT AS sample_rank,
       l_orderkey, l_linenumber, loaded_at, count(*) OVER (PARTITION BY rule_id) AS invalid_count
FROM violations
QUALIFY sample_rank <= 100
