-- uses: declared_datasets, declared_references
WITH RECURSIVE links(here, there) AS (
    SELECT child, parent FROM declared_references UNION SELECT parent, child FROM declared_references
), reached(dataset, other) AS (
    SELECT dataset, dataset FROM declared_datasets
    UNION
    SELECT dataset, there FROM reached JOIN links ON here = other
), members AS (
    SELECT dataset, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY dataset
), sizes AS (
    SELECT component_id, count(child) AS reference_count
    FROM members LEFT JOIN (SELECT DISTINCT child, parent FROM declared_references) ON child = dataset
    GROUP BY component_id
)
SELECT * FROM members JOIN sizes USING (component_id)
