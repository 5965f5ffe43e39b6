SELECT test_suite, count(*) AS executions,
       count(*) FILTER (execution_result = 'FAILED') AS failed_tests_total,
       count(*) FILTER (execution_result = 'UNSTABLE') AS unstable_tests_total
FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM test_executions)
WHERE test_suite IS NOT NULL
GROUP BY ALL
