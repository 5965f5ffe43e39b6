SELECT date_trunc('hour', finished_at) AS hour_start, test_suite, signature, count(*) AS events,
       sum(is_failed)::BIGINT AS failed_tests, sum(is_unstable)::BIGINT AS unstable_tests
FROM (${events})
WHERE received_at <= finished_at + INTERVAL 24 HOURS
GROUP BY ALL
