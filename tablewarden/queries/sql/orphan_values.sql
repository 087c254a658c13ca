-- uses: linked_values, retail_references
SELECT child AS checked_column, value AS orphan_value, count(*) AS row_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM retail_references JOIN linked_values v ON v.name = child
ANTI JOIN linked_values known ON known.name = parent AND known.value = v.value
WHERE value IS NOT NULL
GROUP BY ALL
