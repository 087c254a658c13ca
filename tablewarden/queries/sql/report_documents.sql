WITH documents AS (
    SELECT report_id, received_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
    FROM scan_reports
), fields AS (
    SELECT report_id, place, field, document -> field AS raw,
           try_cast(raw ->> '$' AS DECIMAL(28, 9)) AS number
    FROM documents,
         (VALUES (1, 'scanEndTimestamp'), (2, 'scanStartTimestamp'), (3, 'dataTimestamp')) f(place, field)
), times AS (
    SELECT *, CASE
        WHEN json_type(raw) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND number <> 0
            THEN make_timestamp((number * if(number > 1e12, 1000, 1000000))::BIGINT)
        WHEN regexp_full_match(raw ->> '$', '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast(raw ->> '$' AS TIMESTAMPTZ)))
        WHEN regexp_full_match(raw ->> '$', '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN try_cast(raw ->> '$' AS TIMESTAMP)
        END AS stated_time
    FROM fields
), chosen AS (
    SELECT report_id, arg_min(field, place) AS time_source, arg_min(stated_time, place) AS stated_time
    FROM times WHERE stated_time IS NOT NULL GROUP BY report_id
)
SELECT documents.*, time_source, coalesce(stated_time, received_at) AS executed_at
FROM documents LEFT JOIN chosen USING (report_id)
