WITH names(name, place) AS (
    FROM unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber', 'l_extendedprice',
                 'l_shipdate']) WITH ORDINALITY
), lines AS (
    SELECT [l_orderkey::VARCHAR, l_partkey::VARCHAR, l_suppkey::VARCHAR, l_linenumber::VARCHAR,
            l_extendedprice::VARCHAR, l_shipdate::VARCHAR] AS cells
    FROM raw_lineitem
), counted AS (
    SELECT a.name AS first_name, b.name AS second_name,
           count(cells[a.place] || '|' || cells[b.place]) AS complete_rows,
           count(DISTINCT cells[a.place] || '|' || cells[b.place]) AS distinct_keys,
           distinct_keys / nullif(complete_rows, 0) AS unique_ratio
    FROM names a JOIN names b ON a.place <= b.place LEFT JOIN lines ON true
    GROUP BY 1, 2
)
SELECT concat_ws(',', first_name, nullif(second_name, first_name)) AS key_columns,
       complete_rows, distinct_keys, unique_ratio,
       coalesce(unique_ratio >= 0.98, false) AND (first_name = second_name OR NOT EXISTS (
           FROM counted alone
           WHERE alone.first_name = alone.second_name AND alone.unique_ratio >= 0.98
             AND alone.first_name IN (counted.first_name, counted.second_name))) AS is_candidate
FROM counted
