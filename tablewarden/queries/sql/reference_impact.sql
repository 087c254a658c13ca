-- uses: declared_references
WITH RECURSIVE paths(dataset, dependent_dataset, hops) USING KEY (dataset, dependent_dataset) AS (
    SELECT DISTINCT parent, child, 1 FROM declared_references
    UNION ALL
    SELECT DISTINCT r.parent, p.dependent_dataset, p.hops + 1
    FROM paths p JOIN declared_references r ON r.child = p.dataset
    ANTI JOIN recurring.paths known
      ON known.dataset = r.parent AND known.dependent_dataset = p.dependent_dataset
)
SELECT * FROM paths WHERE dataset <> dependent_dataset
