WITH outcomes AS (
    SELECT test_suite, count(*) AS executions,
           count(*) FILTER (execution_result = 'PASSED') AS passed,
           count(*) FILTER (execution_result = 'FAILED') AS failed,
           count(*) FILTER (execution_result = 'UNSTABLE') AS unstable,
           passed / nullif(passed + failed + unstable, 0) AS pass_rate,
           count(DISTINCT test_name) AS tests,
           count(DISTINCT test_name) FILTER (execution_result IN ('FAILED', 'UNSTABLE')) AS failing_tests
    FROM test_executions
    WHERE test_suite IS NOT NULL
    GROUP BY test_suite
), shares AS (
    SELECT test_suite, events / sum(events) OVER (PARTITION BY test_suite) AS share
    FROM (${signature_counts})
)
SELECT outcomes.*, count(share) AS signatures, max(share) AS top_share, sum(share * share) AS concentration
FROM outcomes LEFT JOIN shares USING (test_suite)
GROUP BY ALL
