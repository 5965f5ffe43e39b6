SELECT test_suite,
       count(*) FILTER (execution_result = 'FAILED') AS failed_tests_total,
       count(*) FILTER (execution_result = 'UNSTABLE') AS unstable_tests_total
FROM test_executions
WHERE execution_result IN ('FAILED', 'UNSTABLE') AND test_suite IS NOT NULL
GROUP BY ALL
