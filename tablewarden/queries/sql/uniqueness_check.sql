-- uses: raw_keys
WITH counted AS (SELECT table_name, key_text, count(*) AS size, count(key_text) AS copies FROM raw_keys GROUP BY ALL)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count,
       count(*) FILTER (copies > 1) AS duplicate_keys,
       coalesce(sum(copies - 1) FILTER (copies > 1), 0)::BIGINT AS excess_rows,
       100::DOUBLE * duplicate_keys / nullif(row_count, 0) AS duplicate_percent,
       CASE WHEN row_count = 0 THEN 'NOT_EVALUATED' WHEN duplicate_keys = 0 THEN 'OK'
            ELSE 'KO' END AS outcome
FROM unnest(['raw_customer', 'raw_orders', 'raw_lineitem', 'raw_partsupp']) AS listed(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
