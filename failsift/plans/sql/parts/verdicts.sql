SELECT *, execution_result <> 'PASSED' AS is_failing,
       row_number() OVER (PARTITION BY test_suite, test_name ORDER BY finished_at, row_id) AS place
FROM test_executions
WHERE execution_result IN ('PASSED', 'FAILED', 'UNSTABLE')
  AND test_suite IS NOT NULL AND test_name IS NOT NULL AND finished_at IS NOT NULL
