-- uses: linked_values, retail_references
WITH directed(checked_column, ref_column, direction) AS (
    SELECT child, parent, 'forward' FROM retail_references
    UNION ALL SELECT parent, child, 'reverse' FROM retail_references
), counted AS (
    SELECT checked_column, ref_column, direction, count(v.value) AS checked_rows,
           count(v.value) - count(known.value) AS invalid_count
    FROM directed
    LEFT JOIN linked_values v ON v.name = checked_column
    LEFT JOIN (SELECT DISTINCT name, value FROM linked_values) known
      ON known.name = ref_column AND known.value = v.value
    GROUP BY ALL
)
SELECT *, if(invalid_count = 0, 'OK', 'KO') AS outcome FROM counted
