SELECT *, l_orderkey IS NULL OR l_linenumber IS NULL AS missing_key,
       coalesce(l_quantity <= 0, false) AS bad_quantity,
       coalesce(l_discount NOT BETWEEN 0 AND 1, false) AS bad_discount,
       coalesce(l_tax NOT BETWEEN 0 AND 1, false) AS bad_tax,
       coalesce(l_shipdate > l_receiptdate, false) AS bad_dates,
       missing_key OR bad_quantity OR bad_discount OR bad_tax OR bad_dates AS is_defective
FROM raw_lineitem
