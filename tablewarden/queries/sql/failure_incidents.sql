-- uses: failure_streaks
SELECT res_id_testcase, times[1] AS started_at, times[-1] AS last_failed_at,
       len(times) AS failure_count, list_max(measures) AS max_value, resolved_at,
       (epoch_us(resolved_at) - epoch_us(started_at)) / 3600e6 AS hours_to_resolve
FROM failure_streaks
