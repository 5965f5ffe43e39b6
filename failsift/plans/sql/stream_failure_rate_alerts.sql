WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, finished_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM test_executions
    WHERE test_suite IS NOT NULL AND received_at <= finished_at + INTERVAL 24 HOURS
)
SELECT test_suite, window_start, count(*) AS executions,
       count(*) FILTER (execution_result IN ('FAILED', 'UNSTABLE')) AS failing,
       failing / executions AS failure_rate
FROM windowed
GROUP BY test_suite, window_start
HAVING executions >= 10 AND 2 * failing >= executions
