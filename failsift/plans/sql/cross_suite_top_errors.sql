SELECT row_number() OVER (ORDER BY count(*) DESC, signature)::INT AS error_rank, signature, count(*) AS events,
       sum(is_failed)::BIGINT AS failed_tests, sum(is_unstable)::BIGINT AS unstable_tests,
       count(DISTINCT test_suite) AS suites,
       count(DISTINCT (test_suite, test_name)) FILTER (test_name IS NOT NULL) AS tests,
       count(DISTINCT build_id) AS builds,
       sum(greatest(coalesce(duration_ms, 0), 0))::BIGINT AS lost_ms,
       first(message_raw ORDER BY message_pos, row_id) AS example_message
FROM (${events})
GROUP BY signature
QUALIFY error_rank <= 100
