-- uses: failure_streaks
SELECT res_id_testcase, times[3] AS raised_at, measures[3] AS raised_value, resolved_at AS cleared_at
FROM failure_streaks
WHERE len(times) >= 3
