WITH used AS (
    SELECT agent, execution_result <> 'PASSED' AS is_failing,
           avg((execution_result <> 'PASSED')::INT) OVER (PARTITION BY test_suite, test_name) AS share
    FROM test_executions
    WHERE execution_result IN ('PASSED', 'FAILED', 'UNSTABLE')
      AND agent IS NOT NULL AND test_suite IS NOT NULL AND test_name IS NOT NULL
)
SELECT agent, count(*) AS executions, count(*) FILTER (is_failing) AS failing,
       sum(share) AS expected_failing, failing / nullif(expected_failing, 0) AS excess_ratio
FROM used
GROUP BY agent
