-- uses: declared_references, latest_status, testcase_places
WITH RECURSIVE failing AS (
    SELECT dataset, count(*) AS failing_checks
    FROM latest_status JOIN testcase_places USING (tst_idf) WHERE last_outcome = 'KO' GROUP BY dataset
), reached(origin, target) AS (
    SELECT dataset, dataset FROM failing
    UNION
    SELECT origin, parent
    FROM reached JOIN declared_references ON child = target SEMI JOIN failing ON dataset = parent
)
SELECT *,
       (SELECT count(*) - 1 FROM reached WHERE origin = dataset) AS upstream_count,
       (SELECT count(*) - 1 FROM reached WHERE target = dataset) AS downstream_count,
       dataset NOT IN (
           SELECT origin FROM (FROM reached EXCEPT SELECT target, origin FROM reached)) AS is_root
FROM failing
