WITH readings AS (
    SELECT project_name, settings,
           trim(settings.source_id, :white_space) AS source_text,
           [CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
            FOR text IN [trim(raw, :white_space)
                         FOR raw IN [settings.weight, settings.low, settings.high]]] AS numbers,
           [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                 THEN try_cast(text AS DATE) END
            FOR text IN [settings.valid_from, settings.valid_until]] AS dates
    FROM manifests
)
SELECT project_name,
       coalesce(CASE WHEN regexp_full_match(source_text, '[+-]?\d+')
                     THEN try_cast(source_text AS BIGINT) END, 1) AS source_id,
       coalesce(numbers[1], 1) AS weight,
       coalesce(numbers[2], 0) AS low,
       coalesce(numbers[3], 0) AS high,
       coalesce(nullif(settings.freq, ''), 'J') AS freq,
       coalesce(dates[1], DATE '1900-01-01') AS valid_from,
       coalesce(dates[2], DATE '2099-12-31') AS valid_until
FROM readings
