WITH loads AS (
    SELECT 'raw_customer' AS table_name, loaded_at FROM raw_customer
    UNION ALL SELECT 'raw_orders', loaded_at FROM raw_orders
    UNION ALL SELECT 'raw_lineitem', loaded_at FROM raw_lineitem
    UNION ALL SELECT 'raw_partsupp', loaded_at FROM raw_partsupp
), calendar AS (
    SELECT table_name,
           unnest(range(min(loaded_at)::DATE, DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
), days AS (
    SELECT c.table_name, load_date, count(loaded_at) AS row_count, max(loaded_at) AS latest
    FROM calendar c LEFT JOIN loads l ON l.table_name = c.table_name AND loaded_at::DATE = load_date
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT if(count(*) = 4, median(e.row_count), NULL) FROM days e
               WHERE e.table_name = d.table_name AND d.load_date - e.load_date IN (7, 14, 21, 28)
              ) AS expected_rows
    FROM days d
)
SELECT table_name, load_date, row_count, expected_rows,
       CASE WHEN expected_rows IS NULL THEN 'unknown'
            WHEN row_count = 0 AND expected_rows > 0 THEN 'missed'
            WHEN row_count < 0.75 * expected_rows THEN 'low'
            WHEN row_count > 1.5 * expected_rows THEN 'high'
            ELSE 'normal' END AS volume,
       (epoch_us((load_date + 1)::TIMESTAMP)
           - epoch_us(max(latest) OVER (PARTITION BY table_name ORDER BY load_date))
       ) / 1e6 / 3600 AS age_hours
FROM compared
