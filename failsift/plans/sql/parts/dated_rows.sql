SELECT *, finished_at::DATE AS run_day, date_trunc('week', finished_at)::DATE AS week_start
FROM test_executions
WHERE finished_at IS NOT NULL AND test_suite IS NOT NULL
