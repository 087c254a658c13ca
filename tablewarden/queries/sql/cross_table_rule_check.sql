WITH shipped AS (
    SELECT (SELECT bool_or(o_orderdate > l_shipdate) FROM raw_orders WHERE o_orderkey = l_orderkey) AS bad
    FROM raw_lineitem
), charged AS (
    SELECT abs(o_totalprice - (
        SELECT sum(l_extendedprice::DECIMAL(38, 2) * (1 - l_discount) * (1 + l_tax))
        FROM raw_lineitem WHERE l_orderkey = o_orderkey)) > 0.01 AS bad
    FROM raw_orders
), counted(rule_id, checked_rows, invalid_count) AS (
    SELECT 'ship_before_order', count(bad), count(*) FILTER (bad) FROM shipped
    UNION ALL SELECT 'total_mismatch', count(bad), count(*) FILTER (bad) FROM charged
)
SELECT *, if(invalid_count = 0, 'OK', 'KO') AS outcome FROM counted
