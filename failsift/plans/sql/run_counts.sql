SELECT count(*) AS rows_read,
       count(*) FILTER (execution_result IN ('FAILED', 'UNSTABLE')) AS failing_rows,
       (SELECT count(*) FROM (${failure_messages})) AS messages
FROM test_executions
