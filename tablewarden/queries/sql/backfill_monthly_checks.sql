WITH dates AS (
    SELECT make_date(2025, month, 1) AS as_of FROM range(2, 8) AS months(month)
), lines AS (
    SELECT * FROM dates JOIN raw_lineitem ON loaded_at < as_of
), placed AS (
    SELECT * FROM dates JOIN raw_orders ON loaded_at < as_of
), measures AS (
    SELECT as_of,
           (SELECT 100::DOUBLE * (count(*) - count(l_orderkey)) / nullif(count(*), 0)
            FROM lines WHERE as_of = d.as_of) AS missing_orderkey,
           (SELECT 100::DOUBLE * count(*) FILTER (copies > 1 AND l_orderkey + l_linenumber IS NOT NULL)
                   / sum(copies)
            FROM (SELECT as_of, l_orderkey, l_linenumber, count(*) AS copies FROM lines GROUP BY ALL)
            WHERE as_of = d.as_of) AS duplicate_key,
           (SELECT count(l_orderkey)::DOUBLE FROM lines l
            ANTI JOIN placed p ON p.as_of = l.as_of AND o_orderkey = l_orderkey
            WHERE as_of = d.as_of) AS orphan_lines,
           (SELECT count(o_orderkey)::DOUBLE FROM placed p
            ANTI JOIN lines l ON p.as_of = l.as_of AND o_orderkey = l_orderkey
            WHERE as_of = d.as_of) AS childless_orders,
           (SELECT count(*)::DOUBLE FROM lines WHERE as_of = d.as_of AND l_quantity <= 0) AS bad_quantity
    FROM dates d
)
SELECT *, CASE WHEN measured_value = 0 THEN 'OK' WHEN measured_value > 0 THEN 'KO'
               ELSE 'NOT_EVALUATED' END AS outcome
FROM measures UNPIVOT INCLUDE NULLS (measured_value FOR check_name IN (COLUMNS(* EXCLUDE (as_of))))
