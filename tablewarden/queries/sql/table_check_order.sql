-- uses: declared_datasets, declared_references, reference_impact
WITH RECURSIVE mutual AS (
    SELECT a.* FROM reference_impact a
    SEMI JOIN reference_impact b ON a.dataset = b.dependent_dataset AND b.dataset = a.dependent_dataset
), members AS (
    SELECT dataset, least(dataset, min(dependent_dataset)) AS group_id,
           count(dependent_dataset) > 0
               OR dataset IN (SELECT child FROM declared_references WHERE child = parent) AS in_cycle
    FROM declared_datasets LEFT JOIN mutual USING (dataset) GROUP BY dataset
), links AS (
    SELECT DISTINCT c.group_id AS child, p.group_id AS parent
    FROM declared_references JOIN members c ON c.dataset = child JOIN members p ON p.dataset = parent
    WHERE c.group_id <> p.group_id
), walks(group_id, steps) AS (
    SELECT DISTINCT group_id, 0 FROM members
    UNION
    SELECT child, steps + 1 FROM walks JOIN links ON parent = group_id
)
SELECT dataset, group_id, in_cycle, max(steps) AS wave
FROM members JOIN walks USING (group_id)
GROUP BY ALL
