-- uses: report_entries
WITH numbered AS (
    SELECT report_id, check_pos, label, try_cast(coalesce(
        nullif(regexp_extract(label, '^\d+$'), ''),
        nullif(regexp_extract(label, '-(\d+)-0$', 1), ''),
        nullif(regexp_extract(label, 'TST_ID=(\d+)', 1), ''),
        nullif(regexp_extract(label, '\d+$'), '')) AS BIGINT) AS legacy_id
    FROM report_entries WHERE res_id_testcase IS NULL
)
SELECT numbered.*, tst_idf IS NOT NULL AS is_known
FROM numbered LEFT JOIN testcases ON tst_idf = legacy_id::VARCHAR
