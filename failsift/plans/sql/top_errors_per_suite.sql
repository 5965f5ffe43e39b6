SELECT test_suite,
       row_number() OVER (PARTITION BY test_suite ORDER BY events DESC, signature)::INT AS error_rank,
       signature, events, failed_tests, unstable_tests, example_message,
       events / sum(events) OVER (PARTITION BY test_suite) AS event_share
FROM (${signature_counts})
QUALIFY error_rank <= 5
