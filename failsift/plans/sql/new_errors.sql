WITH events AS (${dated_events}),
period AS (SELECT max(finished_at)::DATE - 6 AS first_day FROM test_executions)
SELECT test_suite, signature, min(finished_at) AS first_seen,
       first(build_id ORDER BY finished_at, row_id) AS first_build_id,
       first(message_raw ORDER BY finished_at, row_id) AS first_message,
       count(*) AS events,
       signature NOT IN (SELECT signature FROM events WHERE run_day < (FROM period)) AS new_everywhere
FROM events
GROUP BY test_suite, signature
HAVING min(run_day) >= (FROM period)
