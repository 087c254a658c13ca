WITH tallies(row_count, counts) AS (
    SELECT count(*), MAP {
        'positive_balance': count(*) FILTER (c_acctbal < 0),
        'phone_format': count(*) FILTER (NOT regexp_full_match(c_phone, '[0-9+() -]+')),
        'mktsegment_allowed_values': count(*) FILTER (
            c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'MACHINERY', 'HOUSEHOLD', 'FURNITURE'))}
    FROM raw_customer
    UNION ALL
    SELECT count(*), MAP {
        'order_status_valid': count(*) FILTER (o_orderstatus NOT IN ('O', 'F', 'P')),
        'order_price_positive': count(*) FILTER (o_totalprice <= 0),
        'order_priority_valid': count(*) FILTER (
            o_orderpriority NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'))}
    FROM raw_orders
    UNION ALL
    SELECT count(*), MAP {
        'discount_range_valid': count(*) FILTER (l_discount NOT BETWEEN 0 AND 1),
        'tax_range_valid': count(*) FILTER (l_tax NOT BETWEEN 0 AND 1),
        'quantity_positive': count(*) FILTER (l_quantity <= 0),
        'shipdate_coherence': count(*) FILTER (l_shipdate > l_receiptdate)}
    FROM raw_lineitem
    UNION ALL
    SELECT count(*), MAP {'available_qty_nonnegative': count(*) FILTER (ps_availqty < 0)}
    FROM raw_partsupp
    UNION ALL
    SELECT count(*), MAP {'nation_region_valid': count(*) FILTER (n_regionkey NOT BETWEEN 0 AND 4)}
    FROM nation
)
SELECT key AS rule_id, row_count, value AS invalid_count,
       (row_count - value) / nullif(row_count, 0) AS valid_ratio, if(value = 0, 'OK', 'KO') AS outcome
FROM (SELECT row_count, unnest(map_entries(counts), recursive := true) FROM tallies)
