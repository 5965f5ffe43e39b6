SELECT test_suite, signature, count(*) AS events,
       sum(is_failed)::BIGINT AS failed_tests, sum(is_unstable)::BIGINT AS unstable_tests,
       first(message_raw ORDER BY message_pos, row_id) AS example_message,
       min(finished_at) AS first_seen, max(finished_at) AS last_seen
FROM (${events})
GROUP BY ALL
