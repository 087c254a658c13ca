-- uses: line_faults
SELECT date_trunc('hour', loaded_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (missing_key) AS missing_key_count,
       count(*) FILTER (bad_quantity) AS bad_quantity_count,
       count(*) FILTER (bad_discount) AS bad_discount_count,
       count(*) FILTER (bad_tax) AS bad_tax_count,
       count(*) FILTER (bad_dates) AS bad_dates_count,
       if(bool_or(is_defective), 'KO', 'OK') AS outcome
FROM line_faults
GROUP BY window_start
