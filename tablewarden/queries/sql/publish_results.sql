-- uses: stream_publish_results
SELECT * EXCLUDE (report_id) FROM stream_publish_results
UNION ALL
SELECT * FROM result_history
ANTI JOIN stream_publish_results USING (res_id_testcase, res_date_execution)
