WITH counted AS (
    SELECT [count(*) FILTER (l_shipdate > l_receiptdate),
            count(*) FILTER (l_commitdate < l_shipdate),
            NULL,
            count(*) FILTER (l_comment LIKE '%"%"%'),
            count(*) FILTER (NOT regexp_full_match(l_shipmode, '[A-Z]+')),
            count(*) FILTER (NOT regexp_full_match(l_shipinstruct, '[A-Z ]{1,25}')),
            count(*) FILTER (NOT regexp_full_match(l_comment, '([a-z]|[ ;])*')),
            count(*) FILTER (o_orderkey IS NULL)] AS counts
    FROM raw_lineitem LEFT JOIN (SELECT DISTINCT o_orderkey FROM raw_orders) ON o_orderkey = l_orderkey
)
SELECT *, CASE WHEN invalid_count = 0 THEN 'OK' WHEN invalid_count > 0 THEN 'KO' ELSE 'ERROR' END AS outcome
FROM (SELECT generate_subscripts(counts, 1)::INT AS rule_no, unnest(counts) AS invalid_count FROM counted)
