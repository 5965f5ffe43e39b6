WITH attempts AS (
    SELECT * FROM test_executions
    WHERE build_id IS NOT NULL AND test_suite IS NOT NULL AND test_name IS NOT NULL AND attempt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY build_id, test_suite, test_name, attempt ORDER BY row_id) = 1
)
SELECT signature, count(*) AS attempts, count(retry.row_id) AS retried,
       count(*) FILTER (retry.execution_result = 'PASSED') AS recovered,
       recovered / nullif(retried, 0) AS recovery_rate
FROM (${events}) e
LEFT JOIN attempts retry ON retry.build_id = e.build_id AND retry.test_suite = e.test_suite
                        AND retry.test_name = e.test_name AND retry.attempt = e.attempt::BIGINT + 1
WHERE e.row_id IN (SELECT row_id FROM attempts)
GROUP BY signature
