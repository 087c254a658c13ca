WITH stages(stage, cutoff) AS (
    VALUES ('base', TIMESTAMP '2025-06-01'), ('updated', TIMESTAMP 'infinity')
), placed AS (
    SELECT * FROM stages JOIN raw_orders ON loaded_at < cutoff
), measures AS (
    SELECT stage,
           (SELECT 100::DOUBLE * (count(*) - count(o_custkey)) / nullif(count(*), 0)
            FROM placed WHERE stage = s.stage) AS missing_custkey,
           (SELECT 100::DOUBLE * count(o_orderkey) FILTER (copies > 1) / sum(copies)
            FROM (SELECT stage, o_orderkey, count(*) AS copies FROM placed GROUP BY ALL)
            WHERE stage = s.stage) AS duplicate_key,
           (SELECT count(o_custkey)::DOUBLE FROM placed p
            ANTI JOIN raw_customer c ON c_custkey = o_custkey AND c.loaded_at < p.cutoff
            WHERE stage = s.stage) AS orphan_orders,
           (SELECT count(*)::DOUBLE FROM placed WHERE stage = s.stage AND o_totalprice <= 0) AS bad_price
    FROM stages s
)
SELECT *, CASE WHEN measured_value = 0 THEN 'OK' WHEN measured_value > 0 THEN 'KO'
               ELSE 'NOT_EVALUATED' END AS outcome
FROM measures UNPIVOT INCLUDE NULLS (measured_value FOR check_name IN (COLUMNS(* EXCLUDE (stage))))
