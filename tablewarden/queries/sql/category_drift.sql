WITH shares AS (
    SELECT column_name, date_trunc('month', loaded_at)::DATE AS load_month, value,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, load_month) AS share
    FROM raw_lineitem UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (l_returnflag, l_linestatus, l_shipinstruct, l_shipmode))
    GROUP BY 1, 2, 3
), earlier AS (
    SELECT * REPLACE ((load_month + INTERVAL 1 MONTH)::DATE AS load_month) FROM shares
)
SELECT coalesce(a.column_name, b.column_name) AS column_name,
       coalesce(a.load_month, b.load_month) AS load_month,
       sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS distance,
       count(*) - count(b.share) AS new_values, count(*) - count(a.share) AS lost_values
FROM shares a
FULL JOIN earlier b
  ON a.column_name = b.column_name AND a.load_month = b.load_month AND a.value IS NOT DISTINCT FROM b.value
GROUP BY 1, 2
HAVING count(a.share) > 0 AND count(b.share) > 0
