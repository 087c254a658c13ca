-- uses: linked_values
WITH members AS (
    SELECT name, value, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, value FROM linked_values WHERE value IS NOT NULL)
)
SELECT c.name AS child_column, p.name AS parent_column, c.size AS child_values,
       p.size AS parent_values, count(*) AS shared_values, count(*) / c.size AS containment,
       containment >= 0.9 AS is_candidate
FROM members c JOIN members p USING (value)
WHERE split_part(c.name, '.', 1) <> split_part(p.name, '.', 1)
GROUP BY 1, 2, 3, 4
