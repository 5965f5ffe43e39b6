SELECT build_id, ci_job, count(*) AS early_failures, count(DISTINCT test_suite) AS suites,
       first(row_id ORDER BY finished_at, row_id) AS first_row_id, min(finished_at) AS first_failure_at
FROM test_executions JOIN (SELECT DISTINCT * FROM builds) USING (build_id)
WHERE execution_result IN ('FAILED', 'UNSTABLE')
  AND finished_at BETWEEN started_at AND started_at + INTERVAL 30 MINUTES
GROUP BY ALL
