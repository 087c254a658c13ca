-- uses: report_documents, report_entries
SELECT report_id, any_value(document) IS NOT NULL AS readable,
       count(check_pos) AS entry_count,
       count(check_pos) FILTER (res_id_testcase IS NULL) AS dropped_count,
       count(DISTINCT res_id_testcase) AS result_count,
       any_value(time_source) AS time_source
FROM report_documents LEFT JOIN report_entries USING (report_id)
GROUP BY report_id
